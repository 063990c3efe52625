SELECT *, ${hours:delivery_time_hours} AS actual_hours, ${hours:expected_time_hours} AS expected_hours,
    expected_hours - actual_hours AS slack_time, ${flag:delayed} AS delayed_flag
FROM ${history}
