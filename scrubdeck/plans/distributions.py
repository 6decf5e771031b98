"""Distribution reports of the listings' numeric columns.

These are the tables behind histogram, density and box-plot charts: a chart
tool draws them, Spark computes them over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import distribution as dist
from ..sources.tables import read_table

# Numeric features and the target, in report order.
DISTRIBUTION_COLUMNS = ["year", "price", "mileage", "tax", "mpg", "engine_size",
                        "paint_quality", "previous_owners", "has_damage"]

BINS = 30
DENSITY_POINTS = 200


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins of the registration years."""
    return dist.histogram(read_table(spark, data_dir, "car_train"), "year", BINS)


def year_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of registration years on 200 points."""
    return dist.kernel_density(read_table(spark, data_dir, "car_train"), "year",
                               DENSITY_POINTS, BINS)


def year_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of registration years (exact quartiles)."""
    return dist.box_statistics(read_table(spark, data_dir, "car_train"), ["year"]).drop("column_name")


def approx_year_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of registration years with approximate quartiles."""
    return dist.box_statistics(read_table(spark, data_dir, "car_train"), ["year"],
                               exact=False).drop("column_name")


def year_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose year lies outside the 1.5 IQR fences."""
    return dist.box_outliers(read_table(spark, data_dir, "car_train"), "year", ["car_id", "year"])


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of every numeric feature and the price, in one table."""
    return dist.histograms(read_table(spark, data_dir, "car_train"), DISTRIBUTION_COLUMNS, BINS)


def numeric_box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of every numeric feature and the price."""
    return dist.box_statistics(read_table(spark, data_dir, "car_train"), DISTRIBUTION_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

def _histogram_sql(column: str, name: bool) -> str:
    label = f"'{column}' AS column_name, " if name else ""
    return f"""
SELECT {label}CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.width AS lower,
       b.lo + (g.bin + 1) * b.width AS upper, coalesce(c.n, 0) AS n
FROM (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             (CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END
              - CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END) / {BINS}.0 AS width
      FROM (SELECT {column}::DOUBLE AS v FROM car_train WHERE {column} IS NOT NULL)
      HAVING count(*) > 0) b
CROSS JOIN range({BINS}) g(bin)
LEFT JOIN (
  SELECT least(floor((x.v - b2.lo) / b2.width), {BINS - 1}) AS bin, count(*) AS n
  FROM (SELECT {column}::DOUBLE AS v FROM car_train WHERE {column} IS NOT NULL) x,
       (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               (CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END
                - CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END) / {BINS}.0 AS width
        FROM (SELECT {column}::DOUBLE AS v FROM car_train WHERE {column} IS NOT NULL)) b2
  GROUP BY 1) c ON c.bin = g.bin"""


YEAR_HISTOGRAM_SQL = _histogram_sql("year", False)

NUMERIC_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_histogram_sql(c, True) for c in DISTRIBUTION_COLUMNS)


def _box_sql(column: str, name: bool) -> str:
    label = f"'{column}' AS column_name, " if name else ""
    v = f"{column}::DOUBLE"
    return f"""
SELECT {label}q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT min({v}) FROM car_train WHERE {v} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max({v}) FROM car_train WHERE {v} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       (SELECT count(*) FROM car_train
         WHERE {v} < q.q1 - 1.5 * (q.q3 - q.q1) OR {v} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM (SELECT count({v}) AS n, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median,
             quantile_cont({v}, 0.75) AS q3 FROM car_train) q"""


YEAR_BOX_SUMMARY_SQL = _box_sql("year", False)

NUMERIC_BOX_SUMMARIES_SQL = "\nUNION ALL\n".join(_box_sql(c, True) for c in DISTRIBUTION_COLUMNS)

YEAR_BOX_OUTLIERS_SQL = """
SELECT car_id, year, CASE WHEN year < lf THEN 'low' ELSE 'high' END AS side
FROM car_train,
     (SELECT quantile_cont(year, 0.25) - 1.5 * (quantile_cont(year, 0.75) - quantile_cont(year, 0.25)) AS lf,
             quantile_cont(year, 0.75) + 1.5 * (quantile_cont(year, 0.75) - quantile_cont(year, 0.25)) AS uf
      FROM car_train) f
WHERE year < lf OR year > uf"""

YEAR_DENSITY_SQL = f"""
WITH v AS (SELECT year AS v FROM car_train WHERE year IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / {DENSITY_POINTS - 1}.0 AS x, n, lo, hi, h
      FROM p CROSS JOIN range({DENSITY_POINTS}) r(i))
SELECT g.point, g.x,
       sum(exp(-((g.x - v.v) / g.h) * ((g.x - v.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density,
       sum(exp(-((g.x - v.v) / g.h) * ((g.x - v.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi()))
         * g.n * (g.hi - g.lo) / {BINS}.0 AS count_scale
FROM g CROSS JOIN v GROUP BY g.point, g.x, g.n, g.h, g.lo, g.hi"""
