"""Analysis jobs over a table folder, with the default parameters of each question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.operators import analysis, outliers
from isoterma.plans.tables import StationTables, newest_readings

# The airport's station; its place sets the default department and zone of the monthly trend.
DEFAULT_STATION = "0009990015"


def _locations(t: StationTables) -> DataFrame:
    return analysis.station_location(t.estaciones, t.municipios, t.zonas, t.departamentos)


def station_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station with its municipality, zone and department."""
    return _locations(StationTables(spark, tables_dir))


def observation_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its station's place."""
    t = StationTables(spark, tables_dir)
    return analysis.observation_location(t.observaciones, _locations(t))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of 2024 with no reading anywhere in the network."""
    return analysis.missing_days(StationTables(spark, tables_dir).observaciones)


def outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide silent days of 2024 grouped into runs."""
    return analysis.outage_runs(StationTables(spark, tables_dir).observaciones)


def station_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's silent days within its active span."""
    return analysis.station_missing_days(StationTables(spark, tables_dir).observaciones)


def station_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's silent days grouped into runs."""
    return analysis.station_gap_runs(StationTables(spark, tables_dir).observaciones)


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, stations and share per hour of 2024."""
    return analysis.hourly_coverage(StationTables(spark, tables_dir).observaciones)


def hourly_coverage_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and approximate stations per hour of 2024."""
    return analysis.hourly_coverage_approx(StationTables(spark, tables_dir).observaciones)


def hourly_coverage_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, readings and share per hour of 2024."""
    return analysis.hourly_coverage_by_station(StationTables(spark, tables_dir).observaciones)


def station_month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-month statistics of 2024."""
    return outliers.station_month_stats(StationTables(spark, tables_dir).observaciones)


def station_month_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-month count, mean and sketch quartiles of 2024."""
    stats = outliers.station_month_stats_approx(StationTables(spark, tables_dir).observaciones)
    return stats.select("estacion_id", "mes", "lecturas", "promedio", "q1", "q3")


def detect_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside their 2024 station-month fences or z above 3, by z-score."""
    t = StationTables(spark, tables_dir)
    flagged = outliers.detect_outliers(t.observaciones, t.estaciones, t.sensores)
    return flagged.orderBy(F.col("z_score").desc_nulls_first())


def approximate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers judged by sketch quartiles, by z-score."""
    t = StationTables(spark, tables_dir)
    flagged = outliers.approximate_outliers(t.observaciones, t.estaciones, t.sensores)
    return flagged.orderBy(F.col("z_score").desc_nulls_first())


def outlier_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent (class, value) pairs among flagged readings."""
    t = StationTables(spark, tables_dir)
    return outliers.outlier_frequency(outliers.detect_outliers(t.observaciones, t.estaciones, t.sensores))


def outliers_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier counts per zone and month."""
    t = StationTables(spark, tables_dir)
    flagged = outliers.detect_outliers(t.observaciones, t.estaciones, t.sensores)
    return outliers.outliers_by_zone_month(flagged, t.estaciones, t.municipios, t.zonas)


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone x weekday x hour temperature profile."""
    t = StationTables(spark, tables_dir)
    return analysis.weekday_hour_profile(t.observaciones, t.estaciones, t.municipios, t.zonas)


def monthly_trend(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Monthly trend of the zone and department of ``station``'s municipality, 2024."""
    t = StationTables(spark, tables_dir)
    locations = _locations(t)
    place = analysis.station_place_names(locations, station)
    department, zone = place if place is not None else ("", "")
    return analysis.monthly_trend(t.observaciones, locations, department, zone)


def monthly_trend_all_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend of every department and zone, 2024."""
    t = StationTables(spark, tables_dir)
    return analysis.monthly_trend_all_zones(t.observaciones, _locations(t))


def latest_readings(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION, n: int = 5) -> DataFrame:
    """A station's newest readings, by default the airport's."""
    return analysis.latest_readings(newest_readings(spark, tables_dir, station, n), station, n)


def latest_readings_named(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION, n: int = 5) -> DataFrame:
    """A station's newest readings with its name."""
    stations = StationTables(spark, tables_dir).estaciones
    return analysis.latest_readings_named(newest_readings(spark, tables_dir, station, n), stations, station, n)


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport station's March 2024 summary."""
    return analysis.period_summary(StationTables(spark, tables_dir).observaciones)


def daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport station's daily means in March 2024."""
    return analysis.daily_average(StationTables(spark, tables_dir).observaciones)


def period_summary_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's 2024 summary."""
    return analysis.period_summary_by_station(StationTables(spark, tables_dir).observaciones)


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network status board: each station's latest reading."""
    return analysis.latest_reading_per_station(StationTables(spark, tables_dir).observaciones)


def daily_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily extremes, mean, range and count per station."""
    return analysis.daily_station_stats(StationTables(spark, tables_dir).observaciones)


def hourly_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means per station and sensor."""
    return analysis.hourly_station_means(StationTables(spark, tables_dir).observaciones)


def station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's 2024 extremes with their times."""
    return analysis.station_extremes(StationTables(spark, tables_dir).observaciones)


def top_hottest_stations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten warmest stations of each month of 2024."""
    t = StationTables(spark, tables_dir)
    return analysis.top_stations_by_month(outliers.station_month_stats(t.observaciones), t.estaciones)


def reading_count_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and reporting stations per municipality and month."""
    t = StationTables(spark, tables_dir)
    return analysis.reading_count_by_municipality(t.observaciones, t.estaciones, t.municipios, t.departamentos)
