-- The panels' own definitions, with the history that they see narrowed to the time filter.
WITH in_range AS (SELECT * FROM mood_history WHERE date BETWEEN '2024-02-01' AND '2024-02-29')
SELECT * FROM (
    WITH mood_history AS (SELECT * FROM in_range), panels (panel, item, is_other, day, figures) AS (
        SELECT 'map_points', city, false, date::VARCHAR,
               MAP {'lat': lat, 'lon': lon, 'depression_index': depression_index,
                    'scale_low': scale_low, 'scale_high': scale_high, 'colour': colour}
        FROM $map_points
        UNION ALL
        SELECT 'top_cities_by_median', bucket, is_other, '', MAP {'median_index': median_index}
        FROM $top_cities_by_median
        UNION ALL
        SELECT 'city_daily_series', bucket, is_other, date::VARCHAR, MAP {'mean_index': mean_index}
        FROM $city_daily_series
        UNION ALL
        SELECT 'index_extremes', '', false, '', MAP {'highest': highest, 'lowest': lowest}
        FROM $index_extremes
        UNION ALL
        SELECT 'rain_vs_index_trend', '', false, date::VARCHAR,
               MAP {'mean_index': mean_index, 'median_rain': median_rain}
        FROM $rain_vs_index_trend
        UNION ALL
        SELECT 'mood_distribution', bucket, is_other, '', MAP {'percent': "percent"}
        FROM $mood_distribution
        UNION ALL
        SELECT 'city_summary', bucket, is_other, '',
               MAP {'mean_index': mean_index, 'mean_temp': mean_temp, 'mean_rain': mean_rain}
        FROM $city_summary
    )
    SELECT panel, item, is_other, day,
           unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
    FROM panels
)
