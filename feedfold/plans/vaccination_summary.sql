-- vaccinations measures per key
WITH filled AS (
SELECT upper(CASE WHEN country IS NULL OR country = '' THEN '0' ELSE country END) AS k,
       coalesce(total_vaccinations, 0) AS total_vaccinations,
       coalesce(people_vaccinated, 0) AS people_vaccinated,
       coalesce(daily_vaccinations_raw, 0) AS daily_vaccinations_raw,
       coalesce(daily_vaccinations, 0) AS daily_vaccinations,
       CAST(round(CASE WHEN total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred) THEN 0.0 ELSE total_vaccinations_per_hundred END, 0) AS BIGINT) AS total_vaccinations_per_hundred,
       CAST(round(CASE WHEN people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred) THEN 0.0 ELSE people_vaccinated_per_hundred END, 0) AS BIGINT) AS people_vaccinated_per_hundred,
       CAST(round(CASE WHEN people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred) THEN 0.0 ELSE people_fully_vaccinated_per_hundred END, 0) AS BIGINT) AS people_fully_vaccinated_per_hundred,
       coalesce(daily_vaccinations_per_million, 0) AS daily_vaccinations_per_million
FROM vaccination_reports
)
SELECT k AS country,
       max(total_vaccinations) AS total_vaccinations,
       max(people_vaccinated) AS people_vaccinated,
       avg(daily_vaccinations_raw) AS daily_vaccinations_raw,
       avg(daily_vaccinations) AS daily_vaccinations,
       avg(total_vaccinations_per_hundred) AS total_vaccinations_per_hundred,
       CAST(sum(people_vaccinated_per_hundred) AS BIGINT) AS people_vaccinated_per_hundred,
       avg(people_fully_vaccinated_per_hundred) AS people_fully_vaccinated_per_hundred,
       avg(daily_vaccinations_per_million) AS daily_vaccinations_per_million
FROM filled
GROUP BY k
