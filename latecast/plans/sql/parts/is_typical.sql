/* Whether a value passes the outlier rule of the spread `s`. */
CASE
    WHEN coalesce(s.deviation, 0) < 1e-10 THEN true
    WHEN abs(s.skew) <= 0.5 THEN coalesce(abs(@ - s.mean) / s.deviation <= 3, true)
    ELSE s.q1 = s.q3 OR @ BETWEEN round(s.q1 - 1.5 * (s.q3 - s.q1), 6) AND round(s.q3 + 1.5 * (s.q3 - s.q1), 6)
END
