{
    'mean': avg(@), 'deviation': stddev_samp(@), 'skew': ${skewness:@},
    'q1': quantile_cont(@, 0.25), 'q3': quantile_cont(@, 0.75)
}
