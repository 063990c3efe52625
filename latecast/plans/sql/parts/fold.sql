lower(${trim:@})
