"""Tracker that refreshes watched series and raises each oversold alert once."""
