WITH charts AS (
    SELECT region, fetch_date AS chart_date, avg_valence FROM $region_mood WHERE source = 'lastfm'
)
SELECT city, fetch_date, weather_date, chart_date, avg_valence,
       (1 - avg_valence) * (1 + if(is_rainy, 3e-1, 0) + clouds_avg / 100 * 2e-1
                            + humidity_avg / 100 * 1e-1) AS expected_index
FROM $forecast_days d ASOF JOIN charts c ON d.region = c.region AND d.fetch_date >= c.chart_date
WHERE lead_days > 0
