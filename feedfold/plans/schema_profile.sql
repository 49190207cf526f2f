-- type and present values of each indicator column
SELECT 1 AS position, 'iso_code' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (iso_code IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 2 AS position, 'continent' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (continent IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 3 AS position, 'location' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (location IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 4 AS position, 'Date_noted' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (Date_noted IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 5 AS position, 'total_cases' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_cases IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 6 AS position, 'new_cases' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_cases IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 7 AS position, 'new_cases_smoothed' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_cases_smoothed IS NULL OR isnan(new_cases_smoothed))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 8 AS position, 'total_deaths' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_deaths IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 9 AS position, 'new_deaths' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_deaths IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 10 AS position, 'new_deaths_smoothed' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 11 AS position, 'total_cases_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_cases_per_million IS NULL OR isnan(total_cases_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 12 AS position, 'new_cases_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_cases_per_million IS NULL OR isnan(new_cases_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 13 AS position, 'new_cases_smoothed_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 14 AS position, 'total_deaths_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_deaths_per_million IS NULL OR isnan(total_deaths_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 15 AS position, 'new_deaths_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_deaths_per_million IS NULL OR isnan(new_deaths_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 16 AS position, 'new_deaths_smoothed_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 17 AS position, 'reproduction_rate' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (reproduction_rate IS NULL OR isnan(reproduction_rate))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 18 AS position, 'icu_patients' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (icu_patients IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 19 AS position, 'icu_patients_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (icu_patients_per_million IS NULL OR isnan(icu_patients_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 20 AS position, 'hosp_patients' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (hosp_patients IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 21 AS position, 'hosp_patients_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 22 AS position, 'weekly_icu_admissions' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 23 AS position, 'weekly_icu_admissions_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 24 AS position, 'weekly_hosp_admissions' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 25 AS position, 'weekly_hosp_admissions_per_million' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 26 AS position, 'new_tests' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_tests IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 27 AS position, 'total_tests' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_tests IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 28 AS position, 'total_tests_per_thousand' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 29 AS position, 'new_tests_per_thousand' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 30 AS position, 'new_tests_smoothed' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_tests_smoothed IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 31 AS position, 'new_tests_smoothed_per_thousand' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 32 AS position, 'positive_rate' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (positive_rate IS NULL OR isnan(positive_rate))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 33 AS position, 'tests_per_case' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (tests_per_case IS NULL OR isnan(tests_per_case))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 34 AS position, 'tests_units' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (tests_units IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 35 AS position, 'total_vaccinations' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_vaccinations IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 36 AS position, 'people_vaccinated' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (people_vaccinated IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 37 AS position, 'people_fully_vaccinated' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (people_fully_vaccinated IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 38 AS position, 'new_vaccinations' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_vaccinations IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 39 AS position, 'new_vaccinations_smoothed' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_vaccinations_smoothed IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 40 AS position, 'total_vaccinations_per_hundred' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 41 AS position, 'people_vaccinated_per_hundred' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 42 AS position, 'people_fully_vaccinated_per_hundred' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 43 AS position, 'new_vaccinations_smoothed_per_million' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (new_vaccinations_smoothed_per_million IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 44 AS position, 'stringency_index' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (stringency_index IS NULL OR isnan(stringency_index))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 45 AS position, 'population' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT (population IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 46 AS position, 'population_density' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (population_density IS NULL OR isnan(population_density))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 47 AS position, 'median_age' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (median_age IS NULL OR isnan(median_age))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 48 AS position, 'aged_65_older' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (aged_65_older IS NULL OR isnan(aged_65_older))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 49 AS position, 'aged_70_older' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (aged_70_older IS NULL OR isnan(aged_70_older))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 50 AS position, 'gdp_per_capita' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (gdp_per_capita IS NULL OR isnan(gdp_per_capita))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 51 AS position, 'extreme_poverty' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (extreme_poverty IS NULL OR isnan(extreme_poverty))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 52 AS position, 'cardiovasc_death_rate' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (cardiovasc_death_rate IS NULL OR isnan(cardiovasc_death_rate))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 53 AS position, 'diabetes_prevalence' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (diabetes_prevalence IS NULL OR isnan(diabetes_prevalence))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 54 AS position, 'female_smokers' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (female_smokers IS NULL OR isnan(female_smokers))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 55 AS position, 'male_smokers' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (male_smokers IS NULL OR isnan(male_smokers))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 56 AS position, 'handwashing_facilities' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (handwashing_facilities IS NULL OR isnan(handwashing_facilities))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 57 AS position, 'hospital_beds_per_thousand' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 58 AS position, 'life_expectancy' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (life_expectancy IS NULL OR isnan(life_expectancy))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 59 AS position, 'human_development_index' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (human_development_index IS NULL OR isnan(human_development_index))) AS BIGINT) AS n_non_null FROM indicator_reports
UNION ALL
SELECT 60 AS position, 'landed_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) FILTER (WHERE NOT (landed_at IS NULL)) AS BIGINT) AS n_non_null FROM indicator_reports
