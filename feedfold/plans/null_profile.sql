-- missing values (null or NaN) per column of each feed
SELECT 'vaccination_reports' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'iso_code' AS column_name, CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'total_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE total_vaccinations IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE people_vaccinated IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_fully_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE people_fully_vaccinated IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'daily_vaccinations_raw' AS column_name, CAST(count(*) FILTER (WHERE daily_vaccinations_raw IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'daily_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE daily_vaccinations IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'total_vaccinations_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_vaccinated_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_fully_vaccinated_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'daily_vaccinations_per_million' AS column_name, CAST(count(*) FILTER (WHERE daily_vaccinations_per_million IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'vaccines' AS column_name, CAST(count(*) FILTER (WHERE vaccines IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'source_name' AS column_name, CAST(count(*) FILTER (WHERE source_name IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'source_website' AS column_name, CAST(count(*) FILTER (WHERE source_website IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'landed_at' AS column_name, CAST(count(*) FILTER (WHERE landed_at IS NULL) AS BIGINT) AS n_missing FROM vaccination_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dateofrecord' AS column_name, CAST(count(*) FILTER (WHERE dateofrecord IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'country_code' AS column_name, CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'country_name' AS column_name, CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dailydeceased' AS column_name, CAST(count(*) FILTER (WHERE dailydeceased IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'totaldeceased' AS column_name, CAST(count(*) FILTER (WHERE totaldeceased IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dailyconfirmed' AS column_name, CAST(count(*) FILTER (WHERE dailyconfirmed IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dailyrecovered' AS column_name, CAST(count(*) FILTER (WHERE dailyrecovered IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'totalconfirmed' AS column_name, CAST(count(*) FILTER (WHERE totalconfirmed IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'totalrecovered' AS column_name, CAST(count(*) FILTER (WHERE totalrecovered IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'landed_at' AS column_name, CAST(count(*) FILTER (WHERE landed_at IS NULL) AS BIGINT) AS n_missing FROM case_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'iso_code' AS column_name, CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'continent' AS column_name, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'location' AS column_name, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'Date_noted' AS column_name, CAST(count(*) FILTER (WHERE Date_noted IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_cases' AS column_name, CAST(count(*) FILTER (WHERE total_cases IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_cases' AS column_name, CAST(count(*) FILTER (WHERE new_cases IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_cases_smoothed' AS column_name, CAST(count(*) FILTER (WHERE new_cases_smoothed IS NULL OR isnan(new_cases_smoothed)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_deaths' AS column_name, CAST(count(*) FILTER (WHERE total_deaths IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_deaths' AS column_name, CAST(count(*) FILTER (WHERE new_deaths IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_deaths_smoothed' AS column_name, CAST(count(*) FILTER (WHERE new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_cases_per_million' AS column_name, CAST(count(*) FILTER (WHERE total_cases_per_million IS NULL OR isnan(total_cases_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_cases_per_million' AS column_name, CAST(count(*) FILTER (WHERE new_cases_per_million IS NULL OR isnan(new_cases_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_cases_smoothed_per_million' AS column_name, CAST(count(*) FILTER (WHERE new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_deaths_per_million' AS column_name, CAST(count(*) FILTER (WHERE total_deaths_per_million IS NULL OR isnan(total_deaths_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_deaths_per_million' AS column_name, CAST(count(*) FILTER (WHERE new_deaths_per_million IS NULL OR isnan(new_deaths_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_deaths_smoothed_per_million' AS column_name, CAST(count(*) FILTER (WHERE new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'reproduction_rate' AS column_name, CAST(count(*) FILTER (WHERE reproduction_rate IS NULL OR isnan(reproduction_rate)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'icu_patients' AS column_name, CAST(count(*) FILTER (WHERE icu_patients IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'icu_patients_per_million' AS column_name, CAST(count(*) FILTER (WHERE icu_patients_per_million IS NULL OR isnan(icu_patients_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'hosp_patients' AS column_name, CAST(count(*) FILTER (WHERE hosp_patients IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'hosp_patients_per_million' AS column_name, CAST(count(*) FILTER (WHERE hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'weekly_icu_admissions' AS column_name, CAST(count(*) FILTER (WHERE weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'weekly_icu_admissions_per_million' AS column_name, CAST(count(*) FILTER (WHERE weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'weekly_hosp_admissions' AS column_name, CAST(count(*) FILTER (WHERE weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'weekly_hosp_admissions_per_million' AS column_name, CAST(count(*) FILTER (WHERE weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_tests' AS column_name, CAST(count(*) FILTER (WHERE new_tests IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_tests' AS column_name, CAST(count(*) FILTER (WHERE total_tests IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_tests_per_thousand' AS column_name, CAST(count(*) FILTER (WHERE total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_tests_per_thousand' AS column_name, CAST(count(*) FILTER (WHERE new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_tests_smoothed' AS column_name, CAST(count(*) FILTER (WHERE new_tests_smoothed IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_tests_smoothed_per_thousand' AS column_name, CAST(count(*) FILTER (WHERE new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'positive_rate' AS column_name, CAST(count(*) FILTER (WHERE positive_rate IS NULL OR isnan(positive_rate)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'tests_per_case' AS column_name, CAST(count(*) FILTER (WHERE tests_per_case IS NULL OR isnan(tests_per_case)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'tests_units' AS column_name, CAST(count(*) FILTER (WHERE tests_units IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE total_vaccinations IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'people_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE people_vaccinated IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'people_fully_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE people_fully_vaccinated IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE new_vaccinations IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_vaccinations_smoothed' AS column_name, CAST(count(*) FILTER (WHERE new_vaccinations_smoothed IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_vaccinations_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'people_vaccinated_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'people_fully_vaccinated_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_vaccinations_smoothed_per_million' AS column_name, CAST(count(*) FILTER (WHERE new_vaccinations_smoothed_per_million IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'stringency_index' AS column_name, CAST(count(*) FILTER (WHERE stringency_index IS NULL OR isnan(stringency_index)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'population' AS column_name, CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'population_density' AS column_name, CAST(count(*) FILTER (WHERE population_density IS NULL OR isnan(population_density)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'median_age' AS column_name, CAST(count(*) FILTER (WHERE median_age IS NULL OR isnan(median_age)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'aged_65_older' AS column_name, CAST(count(*) FILTER (WHERE aged_65_older IS NULL OR isnan(aged_65_older)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'aged_70_older' AS column_name, CAST(count(*) FILTER (WHERE aged_70_older IS NULL OR isnan(aged_70_older)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'gdp_per_capita' AS column_name, CAST(count(*) FILTER (WHERE gdp_per_capita IS NULL OR isnan(gdp_per_capita)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'extreme_poverty' AS column_name, CAST(count(*) FILTER (WHERE extreme_poverty IS NULL OR isnan(extreme_poverty)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'cardiovasc_death_rate' AS column_name, CAST(count(*) FILTER (WHERE cardiovasc_death_rate IS NULL OR isnan(cardiovasc_death_rate)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'diabetes_prevalence' AS column_name, CAST(count(*) FILTER (WHERE diabetes_prevalence IS NULL OR isnan(diabetes_prevalence)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'female_smokers' AS column_name, CAST(count(*) FILTER (WHERE female_smokers IS NULL OR isnan(female_smokers)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'male_smokers' AS column_name, CAST(count(*) FILTER (WHERE male_smokers IS NULL OR isnan(male_smokers)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'handwashing_facilities' AS column_name, CAST(count(*) FILTER (WHERE handwashing_facilities IS NULL OR isnan(handwashing_facilities)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'hospital_beds_per_thousand' AS column_name, CAST(count(*) FILTER (WHERE hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'life_expectancy' AS column_name, CAST(count(*) FILTER (WHERE life_expectancy IS NULL OR isnan(life_expectancy)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'human_development_index' AS column_name, CAST(count(*) FILTER (WHERE human_development_index IS NULL OR isnan(human_development_index)) AS BIGINT) AS n_missing FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'landed_at' AS column_name, CAST(count(*) FILTER (WHERE landed_at IS NULL) AS BIGINT) AS n_missing FROM indicator_reports
