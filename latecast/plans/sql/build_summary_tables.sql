SELECT epoch, summary AS dimension, value_a AS category, * EXCLUDE (epoch, summary, value_a, value_b, is_pair)
FROM ${summary_cells} WHERE NOT is_pair AND summary != 'overall'
