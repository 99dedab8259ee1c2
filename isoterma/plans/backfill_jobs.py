"""Loading a feed that was published as monthly downloads, one download after another.

The feed is compared with the fact table once, which tells the download that each new reading
first came with. The driver then only loops over downloads; each replaces the months of the
fact table that it has new readings for.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma import schemas
from isoterma.functions.time import instant_to_utc_wall_clock, month_start
from isoterma.operators import cleaning
from isoterma.operators.keys import assign_dense_ids
from isoterma.plans.tables import StationTables
from isoterma.sources.monthly import MONTH, MonthlyTable
from isoterma.sources.store import ensure_checkpoint_dir, files_state, shared_dir, source_key
from isoterma.sources.tables import table_path

AUDIT = "descarga date, filas bigint, rechazadas bigint, nuevas bigint, total bigint"


#: Month in UTC in which a row was published.
DOWNLOAD = "descarga"


def publication_month() -> Column:
    return month_start(instant_to_utc_wall_clock("fechacargue"))


def download_sizes(feed: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Per month of publication, the feed's rows and how many of them a load rejects."""
    judged = feed.select(publication_month().alias(MONTH), F.size(cleaning.reject_reasons(feed)).alias("reasons"))
    sizes = judged.groupBy(MONTH).agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("reasons") > 0).alias("rejected"))
    return {r[MONTH]: (r["all"], r["rejected"]) for r in sizes.collect()}


def added_readings(facts: MonthlyTable, feed: DataFrame, first_id: int) -> DataFrame:
    """Readings of the feed that the fact table lacks, with their month and the download that first has them.

    Ids follow the order of the downloads. Only months that the feed has are compared.
    """
    parsed = cleaning.parse_raw_feed(feed)
    months = [r[MONTH] for r in parsed.select(month_start("fecha").alias(MONTH)).distinct().collect()]
    keys = {"codigoestacion": "estacion_id", "codigosensor": "sensor_id", "valorobservado": "valor", "unidadmedida": "unidad_medida"}
    readings = parsed.select(*[F.col(c).alias(name) for c, name in keys.items()], "fecha", publication_month().alias(DOWNLOAD))
    first = readings.groupBy(*cleaning.FACT_KEY).agg(F.min(DOWNLOAD).alias(DOWNLOAD))
    fresh = first.join(facts.read(months).select(*cleaning.FACT_KEY), cleaning.FACT_KEY, "left_anti")
    numbered = assign_dense_ids(fresh, [DOWNLOAD, *cleaning.FACT_ORDER], first_id=first_id)
    return numbered.select(*cleaning.FACT_COLUMNS, month_start("fecha").alias(MONTH), DOWNLOAD).checkpoint()


def backfill_monthly_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's monthly downloads into ``observaciones`` in order, and tell what each one added.

    The fact table is stored after each download, and the months that it replaced
    are deleted. A stopped run goes on after the last download it stored. Once all
    are stored, running again only returns the audit, until the files change.
    """
    ensure_checkpoint_dir(spark)
    t = StationTables(spark, tables_dir)
    feed = t.datos_provisionales
    state = files_state(spark, table_path(tables_dir, "observaciones"), table_path(tables_dir, "datos_provisionales"))
    facts = MonthlyTable(spark, shared_dir(spark, "monthly_downloads", source_key(tables_dir), state), schemas.OBSERVACIONES)
    order = ["estacion_id", "fecha"]
    if facts.latest() is None:
        base = t.observaciones.withColumn(MONTH, month_start("fecha"))
        size = base.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).first()
        facts.replace(base, order, covers=json.dumps({"total": size["n"], "last_id": size["last"] or 0}))
    audit = json.loads(facts.latest()["covers"])
    total, last_id = audit["total"], audit["last_id"]
    downloads = [d for d in sorted(download_sizes(feed).items()) if d[0].isoformat() > audit.get("download", "")]
    if downloads:
        pending = feed.where(publication_month() >= F.lit(downloads[0][0]))
        added = added_readings(facts, pending, last_id + 1)
        counts = added.groupBy(DOWNLOAD, MONTH).count().collect()
    for month, (rows, rejected) in downloads:
        changed = {r[MONTH]: r["count"] for r in counts if r[DOWNLOAD] == month}
        new = sum(changed.values())
        total, last_id = total + new, last_id + new
        audit = {"download": month.isoformat(), "rows": rows, "rejected": rejected, "new": new, "total": total, "last_id": last_id}
        facts.replace(facts.read(changed).unionByName(added.where(F.col(DOWNLOAD) == F.lit(month)).drop(DOWNLOAD)), order, changed, covers=json.dumps(audit))
        facts.remove_superseded()
    audits = [json.loads(r["covers"]) for r in facts.versions().select("covers").collect()]
    rows = {a["download"]: (dt.date.fromisoformat(a["download"]), a["rows"], a["rejected"], a["new"], a["total"]) for a in audits if "download" in a}
    return spark.createDataFrame([rows[d] for d in sorted(rows)], AUDIT)


# Reference SQL (DuckDB).

BACKFILL_MONTHLY_DOWNLOADS_SQL = f"""
WITH feed AS (SELECT CAST(date_trunc('month', make_timestamp(epoch_us(fechacargue))) AS DATE) AS descarga FROM datos_provisionales),
parsed AS (
  SELECT codigoestacion, codigosensor, valorobservado, unidadmedida, fecha,
         CAST(date_trunc('month', make_timestamp(epoch_us(fechacargue))) AS DATE) AS descarga
  FROM ({cleaning.PARSE_RAW_FEED_SQL})),
first AS (
  SELECT min(descarga) AS descarga FROM parsed p
  WHERE NOT EXISTS (SELECT 1 FROM observaciones o WHERE o.estacion_id = p.codigoestacion AND o.sensor_id = p.codigosensor
                    AND o.valor = p.valorobservado AND o.unidad_medida = p.unidadmedida AND o.fecha = p.fecha)
  GROUP BY codigoestacion, codigosensor, valorobservado, unidadmedida, fecha),
counts AS (
  SELECT descarga, count(*) AS filas,
         count(*) - (SELECT count(*) FROM parsed p WHERE p.descarga = f.descarga) AS rechazadas,
         (SELECT count(*) FROM first n WHERE n.descarga = f.descarga) AS nuevas
  FROM feed f GROUP BY descarga)
SELECT descarga, filas, rechazadas, nuevas,
       CAST((SELECT count(*) FROM observaciones) + sum(nuevas) OVER (ORDER BY descarga) AS BIGINT) AS total
FROM counts
"""
