SELECT DISTINCT delivery_id, column_name, value, z_score, by_iqr, by_zscore FROM ${flagged_measures}
    WHERE by_iqr OR by_zscore
