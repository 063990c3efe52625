/* [part, whole] rounded half up to 4 decimals */
((20000 * @[1]::HUGEINT + @[2]) // nullif(2 * @[2]::HUGEINT, 0)) / 10000
