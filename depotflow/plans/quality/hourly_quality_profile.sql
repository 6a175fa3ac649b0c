SELECT period AS dt_hour, * EXCLUDE (grain, period) FROM {{quality_metrics}} WHERE grain = 'hour'
