-- uses: same_day_weather
SELECT * FROM same_day_weather
