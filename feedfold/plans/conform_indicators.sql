-- the indicators feed filled and bound by position to its staging layout
SELECT CASE WHEN iso_code IS NULL OR iso_code = '' THEN '0' ELSE iso_code END AS iso_code,
       CASE WHEN continent IS NULL OR continent = '' THEN '0' ELSE continent END AS continent,
       CASE WHEN location IS NULL OR location = '' THEN '0' ELSE location END AS location,
       CASE WHEN Date_noted IS NULL OR Date_noted = '' THEN '0' ELSE Date_noted END AS Date_noted,
       coalesce(total_cases, 0) AS total_cases,
       coalesce(new_cases, 0) AS new_cases,
       CASE WHEN new_cases_smoothed IS NULL OR isnan(new_cases_smoothed) THEN 0.0 ELSE new_cases_smoothed END AS new_cases_smoothed,
       coalesce(total_deaths, 0) AS total_deaths,
       coalesce(new_deaths, 0) AS new_deaths,
       CASE WHEN new_deaths_smoothed IS NULL OR isnan(new_deaths_smoothed) THEN 0.0 ELSE new_deaths_smoothed END AS new_deaths_smoothed,
       CASE WHEN total_cases_per_million IS NULL OR isnan(total_cases_per_million) THEN 0.0 ELSE total_cases_per_million END AS total_cases_per_million,
       CASE WHEN new_cases_per_million IS NULL OR isnan(new_cases_per_million) THEN 0.0 ELSE new_cases_per_million END AS new_cases_per_million,
       CASE WHEN new_cases_smoothed_per_million IS NULL OR isnan(new_cases_smoothed_per_million) THEN 0.0 ELSE new_cases_smoothed_per_million END AS new_cases_smoothed_per_million,
       CASE WHEN total_deaths_per_million IS NULL OR isnan(total_deaths_per_million) THEN 0.0 ELSE total_deaths_per_million END AS total_deaths_per_million,
       CASE WHEN new_deaths_per_million IS NULL OR isnan(new_deaths_per_million) THEN 0.0 ELSE new_deaths_per_million END AS new_deaths_per_million,
       CASE WHEN new_deaths_smoothed_per_million IS NULL OR isnan(new_deaths_smoothed_per_million) THEN 0.0 ELSE new_deaths_smoothed_per_million END AS new_deaths_smoothed_per_million,
       CASE WHEN reproduction_rate IS NULL OR isnan(reproduction_rate) THEN 0.0 ELSE reproduction_rate END AS reproduction_rate,
       coalesce(icu_patients, 0) AS icu_patients,
       CASE WHEN icu_patients_per_million IS NULL OR isnan(icu_patients_per_million) THEN 0.0 ELSE icu_patients_per_million END AS icu_patients_per_million,
       coalesce(hosp_patients, 0) AS hosp_patients,
       CASE WHEN hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million) THEN 0.0 ELSE hosp_patients_per_million END AS hosp_patients_per_million,
       CASE WHEN weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions) THEN 0.0 ELSE weekly_icu_admissions END AS weekly_icu_admissions,
       CASE WHEN weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million) THEN 0.0 ELSE weekly_icu_admissions_per_million END AS weekly_icu_admissions_per_million,
       CASE WHEN weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions) THEN 0.0 ELSE weekly_hosp_admissions END AS weekly_hosp_admissions,
       CASE WHEN weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million) THEN 0.0 ELSE weekly_hosp_admissions_per_million END AS weekly_hosp_admissions_per_million,
       coalesce(new_tests, 0) AS new_tests,
       coalesce(total_tests, 0) AS total_tests,
       CASE WHEN total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand) THEN 0.0 ELSE total_tests_per_thousand END AS total_tests_per_thousand,
       CASE WHEN new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand) THEN 0.0 ELSE new_tests_per_thousand END AS new_tests_per_thousand,
       coalesce(new_tests_smoothed, 0) AS new_tests_smoothed,
       CASE WHEN new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand) THEN 0.0 ELSE new_tests_smoothed_per_thousand END AS new_tests_smoothed_per_thousand,
       CASE WHEN positive_rate IS NULL OR isnan(positive_rate) THEN 0.0 ELSE positive_rate END AS positive_rate,
       CASE WHEN tests_per_case IS NULL OR isnan(tests_per_case) THEN 0.0 ELSE tests_per_case END AS tests_per_case,
       CASE WHEN tests_units IS NULL OR tests_units = '' THEN '0' ELSE tests_units END AS tests_units,
       coalesce(total_vaccinations, 0) AS total_vaccinations,
       coalesce(people_vaccinated, 0) AS people_vaccinated,
       coalesce(people_fully_vaccinated, 0) AS people_fully_vaccinated,
       coalesce(new_vaccinations, 0) AS new_vaccinations,
       coalesce(new_vaccinations_smoothed, 0) AS new_vaccinations_smoothed,
       CASE WHEN total_vaccinations_per_hundred IS NULL OR isnan(total_vaccinations_per_hundred) THEN 0.0 ELSE total_vaccinations_per_hundred END AS total_vaccinations_per_hundred,
       CASE WHEN people_vaccinated_per_hundred IS NULL OR isnan(people_vaccinated_per_hundred) THEN 0.0 ELSE people_vaccinated_per_hundred END AS people_vaccinated_per_hundred,
       CASE WHEN people_fully_vaccinated_per_hundred IS NULL OR isnan(people_fully_vaccinated_per_hundred) THEN 0.0 ELSE people_fully_vaccinated_per_hundred END AS people_fully_vaccinated_per_hundred,
       coalesce(new_vaccinations_smoothed_per_million, 0) AS new_vaccinations_smoothed_per_million,
       CASE WHEN stringency_index IS NULL OR isnan(stringency_index) THEN 0.0 ELSE stringency_index END AS stringency_index,
       coalesce(population, 0) AS population,
       CASE WHEN population_density IS NULL OR isnan(population_density) THEN 0.0 ELSE population_density END AS population_density,
       CASE WHEN median_age IS NULL OR isnan(median_age) THEN 0.0 ELSE median_age END AS median_age,
       CASE WHEN aged_65_older IS NULL OR isnan(aged_65_older) THEN 0.0 ELSE aged_65_older END AS aged_65_older,
       CASE WHEN aged_70_older IS NULL OR isnan(aged_70_older) THEN 0.0 ELSE aged_70_older END AS aged_70_older,
       CASE WHEN gdp_per_capita IS NULL OR isnan(gdp_per_capita) THEN 0.0 ELSE gdp_per_capita END AS gdp_per_capita,
       CASE WHEN extreme_poverty IS NULL OR isnan(extreme_poverty) THEN 0.0 ELSE extreme_poverty END AS extreme_poverty,
       CASE WHEN cardiovasc_death_rate IS NULL OR isnan(cardiovasc_death_rate) THEN 0.0 ELSE cardiovasc_death_rate END AS cardiovasc_death_rate,
       CASE WHEN diabetes_prevalence IS NULL OR isnan(diabetes_prevalence) THEN 0.0 ELSE diabetes_prevalence END AS diabetes_prevalence,
       CASE WHEN female_smokers IS NULL OR isnan(female_smokers) THEN 0.0 ELSE female_smokers END AS female_smokers,
       CASE WHEN male_smokers IS NULL OR isnan(male_smokers) THEN 0.0 ELSE male_smokers END AS male_smokers,
       CASE WHEN handwashing_facilities IS NULL OR isnan(handwashing_facilities) THEN 0.0 ELSE handwashing_facilities END AS handwashing_facilities,
       CASE WHEN hospital_beds_per_thousand IS NULL OR isnan(hospital_beds_per_thousand) THEN 0.0 ELSE hospital_beds_per_thousand END AS hospital_beds_per_thousand,
       CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 0.0 ELSE life_expectancy END AS life_expectancy,
       CASE WHEN human_development_index IS NULL OR isnan(human_development_index) THEN 0.0 ELSE human_development_index END AS human_development_index
FROM indicator_reports
