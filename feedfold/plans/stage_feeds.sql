-- rows, width and missing values of each staged feed
SELECT 'vaccinations' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 15 AS n_columns, CAST(count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE iso_code IS NULL) + count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE total_vaccinations IS NULL) + count(*) FILTER (WHERE people_vaccinated IS NULL) + count(*) FILTER (WHERE people_fully_vaccinated IS NULL) + count(*) FILTER (WHERE daily_vaccinations_raw IS NULL) + count(*) FILTER (WHERE daily_vaccinations IS NULL) + count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) + count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) + count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) + count(*) FILTER (WHERE daily_vaccinations_per_million IS NULL) + count(*) FILTER (WHERE vaccines IS NULL) + count(*) FILTER (WHERE source_name IS NULL) + count(*) FILTER (WHERE source_website IS NULL) AS BIGINT) AS n_missing_before, CAST(0 AS BIGINT) AS n_missing_after FROM vaccination_reports
UNION ALL
SELECT 'daily_cases' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 9 AS n_columns, CAST(count(*) FILTER (WHERE dateofrecord IS NULL) + count(*) FILTER (WHERE country_code IS NULL) + count(*) FILTER (WHERE country_name IS NULL) + count(*) FILTER (WHERE dailydeceased IS NULL) + count(*) FILTER (WHERE totaldeceased IS NULL) + count(*) FILTER (WHERE dailyconfirmed IS NULL) + count(*) FILTER (WHERE dailyrecovered IS NULL) + count(*) FILTER (WHERE totalconfirmed IS NULL) + count(*) FILTER (WHERE totalrecovered IS NULL) AS BIGINT) AS n_missing_before, CAST(0 AS BIGINT) AS n_missing_after FROM case_reports
UNION ALL
SELECT 'indicators' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 59 AS n_columns, CAST(count(*) FILTER (WHERE iso_code IS NULL) + count(*) FILTER (WHERE continent IS NULL) + count(*) FILTER (WHERE location IS NULL) + count(*) FILTER (WHERE Date_noted IS NULL) + count(*) FILTER (WHERE total_cases IS NULL) + count(*) FILTER (WHERE new_cases IS NULL) + count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) + count(*) FILTER (WHERE total_deaths IS NULL) + count(*) FILTER (WHERE new_deaths IS NULL) + count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) + count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) + count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) + count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) + count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) + count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) + count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) + count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) + count(*) FILTER (WHERE icu_patients IS NULL) + count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) + count(*) FILTER (WHERE hosp_patients IS NULL) + count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) + count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) + count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) + count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) + count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) + count(*) FILTER (WHERE new_tests IS NULL) + count(*) FILTER (WHERE total_tests IS NULL) + count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) + count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) + count(*) FILTER (WHERE new_tests_smoothed IS NULL) + count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) + count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) + count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) + count(*) FILTER (WHERE tests_units IS NULL) + count(*) FILTER (WHERE total_vaccinations IS NULL) + count(*) FILTER (WHERE people_vaccinated IS NULL) + count(*) FILTER (WHERE people_fully_vaccinated IS NULL) + count(*) FILTER (WHERE new_vaccinations IS NULL) + count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL) + count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) + count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) + count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) + count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL) + count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) + count(*) FILTER (WHERE population IS NULL) + count(*) FILTER (WHERE population_density IS NULL OR isnan(population_density)) + count(*) FILTER (WHERE median_age IS NULL OR isnan(median_age)) + count(*) FILTER (WHERE aged_65_older IS NULL OR isnan(aged_65_older)) + count(*) FILTER (WHERE aged_70_older IS NULL OR isnan(aged_70_older)) + count(*) FILTER (WHERE gdp_per_capita IS NULL OR isnan(gdp_per_capita)) + count(*) FILTER (WHERE extreme_poverty IS NULL OR isnan(extreme_poverty)) + count(*) FILTER (WHERE cardiovasc_death_rate IS NULL OR isnan(cardiovasc_death_rate)) + count(*) FILTER (WHERE diabetes_prevalence IS NULL OR isnan(diabetes_prevalence)) + count(*) FILTER (WHERE female_smokers IS NULL OR isnan(female_smokers)) + count(*) FILTER (WHERE male_smokers IS NULL OR isnan(male_smokers)) + count(*) FILTER (WHERE handwashing_facilities IS NULL OR isnan(handwashing_facilities)) + count(*) FILTER (WHERE hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand)) + count(*) FILTER (WHERE life_expectancy IS NULL OR isnan(life_expectancy)) + count(*) FILTER (WHERE human_development_index IS NULL OR isnan(human_development_index)) AS BIGINT) AS n_missing_before, CAST(0 AS BIGINT) AS n_missing_after FROM indicator_reports
