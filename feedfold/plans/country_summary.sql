-- countries present in all three feeds, 53 measures
WITH v AS (
  SELECT k,
         max(total_vaccinations) AS total_vaccinations,
         max(people_vaccinated) AS people_vaccinated,
         avg(daily_vaccinations_raw) AS daily_vaccinations_raw,
         avg(daily_vaccinations) AS daily_vaccinations,
         avg(total_vaccinations_per_hundred) AS total_vaccinations_per_hundred,
         CAST(sum(people_vaccinated_per_hundred) AS BIGINT) AS people_vaccinated_per_hundred,
         avg(people_fully_vaccinated_per_hundred) AS people_fully_vaccinated_per_hundred,
         avg(daily_vaccinations_per_million) AS daily_vaccinations_per_million
  FROM (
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
  ) GROUP BY k
),
c AS (
  SELECT k,
         avg(dailydeceased) AS dailydeceased,
         max(totaldeceased) AS totaldeceased,
         avg(dailyconfirmed) AS dailyconfirmed,
         avg(dailyrecovered) AS dailyrecovered,
         max(totalconfirmed) AS totalconfirmed,
         max(totalrecovered) AS totalrecovered
  FROM (
SELECT upper(CASE WHEN country_name IS NULL OR country_name = '' THEN '0' ELSE country_name END) AS k,
       coalesce(dailydeceased, 0) AS dailydeceased,
       coalesce(totaldeceased, 0) AS totaldeceased,
       coalesce(dailyconfirmed, 0) AS dailyconfirmed,
       coalesce(dailyrecovered, 0) AS dailyrecovered,
       coalesce(totalconfirmed, 0) AS totalconfirmed,
       coalesce(totalrecovered, 0) AS totalrecovered
FROM case_reports
  ) GROUP BY k
),
i AS (
  SELECT k,
         sum(new_cases_smoothed) AS new_cases_smoothed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
         sum(new_deaths_smoothed) AS new_deaths_smoothed,
         sum(total_cases_per_million) AS total_cases_per_million,
         sum(new_cases_per_million) AS new_cases_per_million,
         sum(new_cases_smoothed_per_million) AS new_cases_smoothed_per_million,
         sum(total_deaths_per_million) AS total_deaths_per_million,
         sum(new_deaths_per_million) AS new_deaths_per_million,
         sum(new_deaths_smoothed_per_million) AS new_deaths_smoothed_per_million,
         sum(reproduction_rate) AS reproduction_rate,
         CAST(sum(icu_patients) AS BIGINT) AS icu_patients,
         sum(icu_patients_per_million) AS icu_patients_per_million,
         sum(hosp_patients_per_million) AS hosp_patients_per_million,
         sum(weekly_icu_admissions) AS weekly_icu_admissions,
         sum(weekly_icu_admissions_per_million) AS weekly_icu_admissions_per_million,
         sum(weekly_hosp_admissions) AS weekly_hosp_admissions,
         sum(weekly_hosp_admissions_per_million) AS weekly_hosp_admissions_per_million,
         avg(total_tests_per_thousand) AS total_tests_per_thousand,
         avg(new_tests_per_thousand) AS new_tests_per_thousand,
         sum(new_tests_smoothed_per_thousand) AS new_tests_smoothed_per_thousand,
         sum(positive_rate) AS positive_rate,
         sum(tests_per_case) AS tests_per_case,
         sum(total_vaccinations_per_hundred) AS total_vaccinations_per_hundred,
         sum(people_vaccinated_per_hundred) AS people_vaccinated_per_hundred,
         sum(people_fully_vaccinated_per_hundred) AS people_fully_vaccinated_per_hundred,
         CAST(sum(new_vaccinations_smoothed_per_million) AS BIGINT) AS new_vaccinations_smoothed_per_million,
         avg(stringency_index) AS stringency_index,
         max(population) AS population,
         max(population_density) AS population_density,
         sum(median_age) AS median_age,
         sum(aged_65_older) AS aged_65_older,
         sum(aged_70_older) AS aged_70_older,
         avg(gdp_per_capita) AS gdp_per_capita,
         sum(extreme_poverty) AS extreme_poverty,
         sum(cardiovasc_death_rate) AS cardiovasc_death_rate,
         sum(diabetes_prevalence) AS diabetes_prevalence,
         avg(female_smokers) AS female_smokers,
         sum(male_smokers) AS male_smokers,
         sum(handwashing_facilities) AS handwashing_facilities,
         sum(hospital_beds_per_thousand) AS hospital_beds_per_thousand,
         avg(life_expectancy) AS life_expectancy,
         avg(human_development_index) AS human_development_index
  FROM (
SELECT upper(CASE WHEN location IS NULL OR location = '' THEN '0' ELSE location END) AS k,
       CASE WHEN new_cases_smoothed IS NULL OR isnan(new_cases_smoothed) THEN 0.0 ELSE new_cases_smoothed END AS new_cases_smoothed,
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
       CASE WHEN hosp_patients_per_million IS NULL OR isnan(hosp_patients_per_million) THEN 0.0 ELSE hosp_patients_per_million END AS hosp_patients_per_million,
       CASE WHEN weekly_icu_admissions IS NULL OR isnan(weekly_icu_admissions) THEN 0.0 ELSE weekly_icu_admissions END AS weekly_icu_admissions,
       CASE WHEN weekly_icu_admissions_per_million IS NULL OR isnan(weekly_icu_admissions_per_million) THEN 0.0 ELSE weekly_icu_admissions_per_million END AS weekly_icu_admissions_per_million,
       CASE WHEN weekly_hosp_admissions IS NULL OR isnan(weekly_hosp_admissions) THEN 0.0 ELSE weekly_hosp_admissions END AS weekly_hosp_admissions,
       CASE WHEN weekly_hosp_admissions_per_million IS NULL OR isnan(weekly_hosp_admissions_per_million) THEN 0.0 ELSE weekly_hosp_admissions_per_million END AS weekly_hosp_admissions_per_million,
       CASE WHEN total_tests_per_thousand IS NULL OR isnan(total_tests_per_thousand) THEN 0.0 ELSE total_tests_per_thousand END AS total_tests_per_thousand,
       CASE WHEN new_tests_per_thousand IS NULL OR isnan(new_tests_per_thousand) THEN 0.0 ELSE new_tests_per_thousand END AS new_tests_per_thousand,
       CASE WHEN new_tests_smoothed_per_thousand IS NULL OR isnan(new_tests_smoothed_per_thousand) THEN 0.0 ELSE new_tests_smoothed_per_thousand END AS new_tests_smoothed_per_thousand,
       CASE WHEN positive_rate IS NULL OR isnan(positive_rate) THEN 0.0 ELSE positive_rate END AS positive_rate,
       CASE WHEN tests_per_case IS NULL OR isnan(tests_per_case) THEN 0.0 ELSE tests_per_case END AS tests_per_case,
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
  ) GROUP BY k
)
SELECT v.k AS country,
       v.total_vaccinations,
       v.people_vaccinated,
       round_even(v.daily_vaccinations_raw, 2) AS daily_vaccinations_raw,
       round_even(v.daily_vaccinations, 2) AS daily_vaccinations,
       v.people_vaccinated_per_hundred,
       round_even(v.people_fully_vaccinated_per_hundred, 2) AS people_fully_vaccinated_per_hundred,
       round_even(v.daily_vaccinations_per_million, 2) AS daily_vaccinations_per_million,
       round_even(c.dailydeceased, 2) AS dailydeceased,
       c.totaldeceased,
       round_even(c.dailyconfirmed, 2) AS dailyconfirmed,
       round_even(c.dailyrecovered, 2) AS dailyrecovered,
       c.totalconfirmed,
       c.totalrecovered,
       round_even(i.new_cases_smoothed, 2) AS new_cases_smoothed,
       i.new_deaths,
       round_even(i.new_deaths_smoothed, 2) AS new_deaths_smoothed,
       round_even(i.total_cases_per_million, 2) AS total_cases_per_million,
       round_even(i.new_cases_per_million, 2) AS new_cases_per_million,
       round_even(i.new_cases_smoothed_per_million, 2) AS new_cases_smoothed_per_million,
       round_even(i.total_deaths_per_million, 2) AS total_deaths_per_million,
       round_even(i.new_deaths_per_million, 2) AS new_deaths_per_million,
       round_even(i.new_deaths_smoothed_per_million, 2) AS new_deaths_smoothed_per_million,
       round_even(i.reproduction_rate, 2) AS reproduction_rate,
       i.icu_patients,
       round_even(i.icu_patients_per_million, 2) AS icu_patients_per_million,
       round_even(i.hosp_patients_per_million, 2) AS hosp_patients_per_million,
       round_even(i.weekly_icu_admissions, 2) AS weekly_icu_admissions,
       round_even(i.weekly_icu_admissions_per_million, 2) AS weekly_icu_admissions_per_million,
       round_even(i.weekly_hosp_admissions, 2) AS weekly_hosp_admissions,
       round_even(i.weekly_hosp_admissions_per_million, 2) AS weekly_hosp_admissions_per_million,
       round_even(i.total_tests_per_thousand, 2) AS total_tests_per_thousand,
       round_even(i.new_tests_per_thousand, 2) AS new_tests_per_thousand,
       round_even(i.new_tests_smoothed_per_thousand, 2) AS new_tests_smoothed_per_thousand,
       round_even(i.positive_rate, 2) AS positive_rate,
       round_even(i.tests_per_case, 2) AS tests_per_case,
       round_even(v.total_vaccinations_per_hundred, 2) AS total_vaccinations_per_hundred,
       i.new_vaccinations_smoothed_per_million,
       round_even(i.stringency_index, 2) AS stringency_index,
       i.population,
       round_even(i.population_density, 2) AS population_density,
       round_even(i.median_age, 2) AS median_age,
       round_even(i.aged_65_older, 2) AS aged_65_older,
       round_even(i.aged_70_older, 2) AS aged_70_older,
       round_even(i.gdp_per_capita, 2) AS gdp_per_capita,
       round_even(i.extreme_poverty, 2) AS extreme_poverty,
       round_even(i.cardiovasc_death_rate, 2) AS cardiovasc_death_rate,
       round_even(i.diabetes_prevalence, 2) AS diabetes_prevalence,
       round_even(i.female_smokers, 2) AS female_smokers,
       round_even(i.male_smokers, 2) AS male_smokers,
       round_even(i.handwashing_facilities, 2) AS handwashing_facilities,
       round_even(i.hospital_beds_per_thousand, 2) AS hospital_beds_per_thousand,
       round_even(i.life_expectancy, 2) AS life_expectancy,
       round_even(i.human_development_index, 2) AS human_development_index
FROM v
JOIN c ON v.k = c.k
JOIN i ON v.k = i.k
