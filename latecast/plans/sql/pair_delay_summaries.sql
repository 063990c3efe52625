SELECT epoch, summary AS pair, * EXCLUDE (epoch, summary, is_pair, avg_package_weight_kg) FROM ${summary_cells}
    WHERE is_pair
