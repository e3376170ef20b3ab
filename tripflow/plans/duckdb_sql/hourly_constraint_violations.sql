SELECT 'dataset_not_null' AS rule, count(*) FILTER (WHERE dataset IS NULL)::BIGINT AS violations FROM hourly_loads
UNION ALL SELECT 'hour_not_null', count(*) FILTER (WHERE hour_of_day IS NULL)::BIGINT FROM hourly_loads
UNION ALL SELECT 'hour_in_range', count(*) FILTER (WHERE hour_of_day < 0 OR hour_of_day > 23)::BIGINT FROM hourly_loads
UNION ALL SELECT 'unique_key', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT dataset, hour_of_day, data_month FROM hourly_loads)))::BIGINT FROM hourly_loads
