1706508600000
