-- the vaccinations feed filled and bound by position to its staging layout
SELECT CASE WHEN country IS NULL OR country = '' THEN '0' ELSE country END AS country,
       CASE WHEN iso_code IS NULL OR iso_code = '' THEN '0' ELSE iso_code END AS iso_code,
       CASE WHEN date IS NULL OR date = '' THEN '0' ELSE date END AS date,
       coalesce(total_vaccinations, 0) AS total_vaccinations,
       coalesce(people_vaccinated, 0) AS people_vaccinated,
       coalesce(people_fully_vaccinated, 0) AS people_fully_vaccinated,
       coalesce(daily_vaccinations_raw, 0) AS daily_vaccinations_raw,
       coalesce(daily_vaccinations, 0) AS daily_vaccinations,
       CAST(round(CASE WHEN total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred) THEN 0.0 ELSE total_vaccinations_per_hundred END, 0) AS BIGINT) AS total_vaccinations_per_hundred,
       CAST(round(CASE WHEN people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred) THEN 0.0 ELSE people_vaccinated_per_hundred END, 0) AS BIGINT) AS people_vaccinated_per_hundred,
       CAST(round(CASE WHEN people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred) THEN 0.0 ELSE people_fully_vaccinated_per_hundred END, 0) AS BIGINT) AS people_fully_vaccinated_per_hundred,
       coalesce(daily_vaccinations_per_million, 0) AS daily_vaccinations_per_million,
       CASE WHEN vaccines IS NULL OR vaccines = '' THEN '0' ELSE vaccines END AS vaccines,
       CASE WHEN source_name IS NULL OR source_name = '' THEN '0' ELSE source_name END AS source_name,
       CASE WHEN source_website IS NULL OR source_website = '' THEN '0' ELSE source_website END AS source_website
FROM vaccination_reports
