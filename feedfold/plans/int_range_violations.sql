-- values of declared-int columns outside the 32-bit range
SELECT * FROM (
SELECT 'vaccination_reports' AS table_name, 'total_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE (total_vaccinations IS NOT NULL AND (total_vaccinations < -2147483648 OR total_vaccinations > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(total_vaccinations, abs(total_vaccinations)) FILTER (WHERE (total_vaccinations IS NOT NULL AND (total_vaccinations < -2147483648 OR total_vaccinations > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE (people_vaccinated IS NOT NULL AND (people_vaccinated < -2147483648 OR people_vaccinated > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(people_vaccinated, abs(people_vaccinated)) FILTER (WHERE (people_vaccinated IS NOT NULL AND (people_vaccinated < -2147483648 OR people_vaccinated > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_fully_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE (people_fully_vaccinated IS NOT NULL AND (people_fully_vaccinated < -2147483648 OR people_fully_vaccinated > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(people_fully_vaccinated, abs(people_fully_vaccinated)) FILTER (WHERE (people_fully_vaccinated IS NOT NULL AND (people_fully_vaccinated < -2147483648 OR people_fully_vaccinated > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'daily_vaccinations_raw' AS column_name, CAST(count(*) FILTER (WHERE (daily_vaccinations_raw IS NOT NULL AND (daily_vaccinations_raw < -2147483648 OR daily_vaccinations_raw > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(daily_vaccinations_raw, abs(daily_vaccinations_raw)) FILTER (WHERE (daily_vaccinations_raw IS NOT NULL AND (daily_vaccinations_raw < -2147483648 OR daily_vaccinations_raw > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'daily_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE (daily_vaccinations IS NOT NULL AND (daily_vaccinations < -2147483648 OR daily_vaccinations > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(daily_vaccinations, abs(daily_vaccinations)) FILTER (WHERE (daily_vaccinations IS NOT NULL AND (daily_vaccinations < -2147483648 OR daily_vaccinations > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'total_vaccinations_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE (total_vaccinations_per_hundred IS NOT NULL AND NOT isnan(total_vaccinations_per_hundred) AND (round(total_vaccinations_per_hundred, 0) < -2147483648 OR round(total_vaccinations_per_hundred, 0) > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(total_vaccinations_per_hundred, abs(total_vaccinations_per_hundred)) FILTER (WHERE (total_vaccinations_per_hundred IS NOT NULL AND NOT isnan(total_vaccinations_per_hundred) AND (round(total_vaccinations_per_hundred, 0) < -2147483648 OR round(total_vaccinations_per_hundred, 0) > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_vaccinated_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE (people_vaccinated_per_hundred IS NOT NULL AND NOT isnan(people_vaccinated_per_hundred) AND (round(people_vaccinated_per_hundred, 0) < -2147483648 OR round(people_vaccinated_per_hundred, 0) > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(people_vaccinated_per_hundred, abs(people_vaccinated_per_hundred)) FILTER (WHERE (people_vaccinated_per_hundred IS NOT NULL AND NOT isnan(people_vaccinated_per_hundred) AND (round(people_vaccinated_per_hundred, 0) < -2147483648 OR round(people_vaccinated_per_hundred, 0) > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'people_fully_vaccinated_per_hundred' AS column_name, CAST(count(*) FILTER (WHERE (people_fully_vaccinated_per_hundred IS NOT NULL AND NOT isnan(people_fully_vaccinated_per_hundred) AND (round(people_fully_vaccinated_per_hundred, 0) < -2147483648 OR round(people_fully_vaccinated_per_hundred, 0) > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(people_fully_vaccinated_per_hundred, abs(people_fully_vaccinated_per_hundred)) FILTER (WHERE (people_fully_vaccinated_per_hundred IS NOT NULL AND NOT isnan(people_fully_vaccinated_per_hundred) AND (round(people_fully_vaccinated_per_hundred, 0) < -2147483648 OR round(people_fully_vaccinated_per_hundred, 0) > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, 'daily_vaccinations_per_million' AS column_name, CAST(count(*) FILTER (WHERE (daily_vaccinations_per_million IS NOT NULL AND (daily_vaccinations_per_million < -2147483648 OR daily_vaccinations_per_million > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(daily_vaccinations_per_million, abs(daily_vaccinations_per_million)) FILTER (WHERE (daily_vaccinations_per_million IS NOT NULL AND (daily_vaccinations_per_million < -2147483648 OR daily_vaccinations_per_million > 2147483647))) AS DOUBLE) AS max_value FROM vaccination_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dailydeceased' AS column_name, CAST(count(*) FILTER (WHERE (dailydeceased IS NOT NULL AND (dailydeceased < -2147483648 OR dailydeceased > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(dailydeceased, abs(dailydeceased)) FILTER (WHERE (dailydeceased IS NOT NULL AND (dailydeceased < -2147483648 OR dailydeceased > 2147483647))) AS DOUBLE) AS max_value FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'totaldeceased' AS column_name, CAST(count(*) FILTER (WHERE (totaldeceased IS NOT NULL AND (totaldeceased < -2147483648 OR totaldeceased > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(totaldeceased, abs(totaldeceased)) FILTER (WHERE (totaldeceased IS NOT NULL AND (totaldeceased < -2147483648 OR totaldeceased > 2147483647))) AS DOUBLE) AS max_value FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dailyconfirmed' AS column_name, CAST(count(*) FILTER (WHERE (dailyconfirmed IS NOT NULL AND (dailyconfirmed < -2147483648 OR dailyconfirmed > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(dailyconfirmed, abs(dailyconfirmed)) FILTER (WHERE (dailyconfirmed IS NOT NULL AND (dailyconfirmed < -2147483648 OR dailyconfirmed > 2147483647))) AS DOUBLE) AS max_value FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'dailyrecovered' AS column_name, CAST(count(*) FILTER (WHERE (dailyrecovered IS NOT NULL AND (dailyrecovered < -2147483648 OR dailyrecovered > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(dailyrecovered, abs(dailyrecovered)) FILTER (WHERE (dailyrecovered IS NOT NULL AND (dailyrecovered < -2147483648 OR dailyrecovered > 2147483647))) AS DOUBLE) AS max_value FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'totalconfirmed' AS column_name, CAST(count(*) FILTER (WHERE (totalconfirmed IS NOT NULL AND (totalconfirmed < -2147483648 OR totalconfirmed > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(totalconfirmed, abs(totalconfirmed)) FILTER (WHERE (totalconfirmed IS NOT NULL AND (totalconfirmed < -2147483648 OR totalconfirmed > 2147483647))) AS DOUBLE) AS max_value FROM case_reports
UNION ALL
SELECT 'case_reports' AS table_name, 'totalrecovered' AS column_name, CAST(count(*) FILTER (WHERE (totalrecovered IS NOT NULL AND (totalrecovered < -2147483648 OR totalrecovered > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(totalrecovered, abs(totalrecovered)) FILTER (WHERE (totalrecovered IS NOT NULL AND (totalrecovered < -2147483648 OR totalrecovered > 2147483647))) AS DOUBLE) AS max_value FROM case_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_deaths' AS column_name, CAST(count(*) FILTER (WHERE (total_deaths IS NOT NULL AND (total_deaths < -2147483648 OR total_deaths > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(total_deaths, abs(total_deaths)) FILTER (WHERE (total_deaths IS NOT NULL AND (total_deaths < -2147483648 OR total_deaths > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_deaths' AS column_name, CAST(count(*) FILTER (WHERE (new_deaths IS NOT NULL AND (new_deaths < -2147483648 OR new_deaths > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(new_deaths, abs(new_deaths)) FILTER (WHERE (new_deaths IS NOT NULL AND (new_deaths < -2147483648 OR new_deaths > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'icu_patients' AS column_name, CAST(count(*) FILTER (WHERE (icu_patients IS NOT NULL AND (icu_patients < -2147483648 OR icu_patients > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(icu_patients, abs(icu_patients)) FILTER (WHERE (icu_patients IS NOT NULL AND (icu_patients < -2147483648 OR icu_patients > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'hosp_patients' AS column_name, CAST(count(*) FILTER (WHERE (hosp_patients IS NOT NULL AND (hosp_patients < -2147483648 OR hosp_patients > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(hosp_patients, abs(hosp_patients)) FILTER (WHERE (hosp_patients IS NOT NULL AND (hosp_patients < -2147483648 OR hosp_patients > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_tests' AS column_name, CAST(count(*) FILTER (WHERE (new_tests IS NOT NULL AND (new_tests < -2147483648 OR new_tests > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(new_tests, abs(new_tests)) FILTER (WHERE (new_tests IS NOT NULL AND (new_tests < -2147483648 OR new_tests > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_tests' AS column_name, CAST(count(*) FILTER (WHERE (total_tests IS NOT NULL AND (total_tests < -2147483648 OR total_tests > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(total_tests, abs(total_tests)) FILTER (WHERE (total_tests IS NOT NULL AND (total_tests < -2147483648 OR total_tests > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_tests_smoothed' AS column_name, CAST(count(*) FILTER (WHERE (new_tests_smoothed IS NOT NULL AND (new_tests_smoothed < -2147483648 OR new_tests_smoothed > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(new_tests_smoothed, abs(new_tests_smoothed)) FILTER (WHERE (new_tests_smoothed IS NOT NULL AND (new_tests_smoothed < -2147483648 OR new_tests_smoothed > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'total_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE (total_vaccinations IS NOT NULL AND (total_vaccinations < -2147483648 OR total_vaccinations > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(total_vaccinations, abs(total_vaccinations)) FILTER (WHERE (total_vaccinations IS NOT NULL AND (total_vaccinations < -2147483648 OR total_vaccinations > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'people_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE (people_vaccinated IS NOT NULL AND (people_vaccinated < -2147483648 OR people_vaccinated > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(people_vaccinated, abs(people_vaccinated)) FILTER (WHERE (people_vaccinated IS NOT NULL AND (people_vaccinated < -2147483648 OR people_vaccinated > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'people_fully_vaccinated' AS column_name, CAST(count(*) FILTER (WHERE (people_fully_vaccinated IS NOT NULL AND (people_fully_vaccinated < -2147483648 OR people_fully_vaccinated > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(people_fully_vaccinated, abs(people_fully_vaccinated)) FILTER (WHERE (people_fully_vaccinated IS NOT NULL AND (people_fully_vaccinated < -2147483648 OR people_fully_vaccinated > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_vaccinations' AS column_name, CAST(count(*) FILTER (WHERE (new_vaccinations IS NOT NULL AND (new_vaccinations < -2147483648 OR new_vaccinations > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(new_vaccinations, abs(new_vaccinations)) FILTER (WHERE (new_vaccinations IS NOT NULL AND (new_vaccinations < -2147483648 OR new_vaccinations > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_vaccinations_smoothed' AS column_name, CAST(count(*) FILTER (WHERE (new_vaccinations_smoothed IS NOT NULL AND (new_vaccinations_smoothed < -2147483648 OR new_vaccinations_smoothed > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(new_vaccinations_smoothed, abs(new_vaccinations_smoothed)) FILTER (WHERE (new_vaccinations_smoothed IS NOT NULL AND (new_vaccinations_smoothed < -2147483648 OR new_vaccinations_smoothed > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
UNION ALL
SELECT 'indicator_reports' AS table_name, 'new_vaccinations_smoothed_per_million' AS column_name, CAST(count(*) FILTER (WHERE (new_vaccinations_smoothed_per_million IS NOT NULL AND (new_vaccinations_smoothed_per_million < -2147483648 OR new_vaccinations_smoothed_per_million > 2147483647))) AS BIGINT) AS n_over, CAST(arg_max(new_vaccinations_smoothed_per_million, abs(new_vaccinations_smoothed_per_million)) FILTER (WHERE (new_vaccinations_smoothed_per_million IS NOT NULL AND (new_vaccinations_smoothed_per_million < -2147483648 OR new_vaccinations_smoothed_per_million > 2147483647))) AS DOUBLE) AS max_value FROM indicator_reports
) WHERE n_over > 0
