len(@) = 64 AND len(list_filter(@, lambda x: isfinite(x))) = 64 AND len(list_filter(@, lambda x: x != 0)) > 0
