100 * (list_reduce([greatest(d, 0) FOR d IN changes], lambda s, x: s + (x - s) / 14) / nullif(
    list_reduce([greatest(d, 0) FOR d IN changes], lambda s, x: s + (x - s) / 14)
    + list_reduce([greatest(-d, 0) FOR d IN changes], lambda s, x: s + (x - s) / 14), 0))
