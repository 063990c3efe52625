CASE WHEN round(@, 6) - floor(round(@, 6)) = 0.5 THEN 2 * round(@ / 2) ELSE round(@) END
