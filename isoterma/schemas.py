"""Explicit schemas of the station model.

Schemas are never inferred: inference turns station codes such as ``0042``
into integers and loses the leading zeros.  Column names follow the source
model (Spanish): estacion station, sensor, valor value, fecha time,
municipio municipality, zona hydrographic zone, departamento department.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The twelve columns of the raw feed as published, in source order.
RAW_FEED_SOURCE_COLUMNS = [
    "codigoestacion",
    "codigosensor",
    "fechaobservacion",
    "valorobservado",
    "nombreestacion",
    "departamento",
    "municipio",
    "zonahidrografica",
    "latitud",
    "longitud",
    "descripcionsensor",
    "unidadmedida",
]

# Raw feed: codes and times stay text; fechacargue is the publication instant.
RAW_FEED = _struct(
    ("codigoestacion", StringType()),
    ("codigosensor", StringType()),
    ("fechaobservacion", StringType()),
    ("valorobservado", DoubleType()),
    ("nombreestacion", StringType()),
    ("departamento", StringType()),
    ("municipio", StringType()),
    ("zonahidrografica", StringType()),
    ("latitud", DoubleType()),
    ("longitud", DoubleType()),
    ("descripcionsensor", StringType()),
    ("unidadmedida", StringType()),
    ("fechacargue", TimestampType()),
)

# Same feed without the publication instant, as a CSV download carries it.
RAW_FEED_CSV = _struct(*[(f.name, f.dataType) for f in RAW_FEED.fields if f.name != "fechacargue"])

OBSERVACIONES = _struct(
    ("id", LongType()),
    ("estacion_id", StringType()),
    ("sensor_id", StringType()),
    ("valor", DoubleType()),
    ("unidad_medida", StringType()),
    ("fecha", TimestampNTZType()),
)

ESTACIONES = _struct(
    ("id", StringType()),
    ("nombre", StringType()),
    ("municipio_id", IntegerType()),
    ("latitud", DoubleType()),
    ("longitud", DoubleType()),
)

MUNICIPIOS = _struct(
    ("id", IntegerType()),
    ("nombre", StringType()),
    ("departamento_id", IntegerType()),
    ("zona_id", IntegerType()),
)

ZONAS = _struct(("id", IntegerType()), ("nombre", StringType()))
DEPARTAMENTOS = _struct(("id", IntegerType()), ("nombre", StringType()))
SENSORES = _struct(("id", StringType()), ("nombre", StringType()))

MEDICIONES_JSON = _struct(
    ("doc_id", LongType()),
    ("archivo", StringType()),
    ("recibido", TimestampType()),
    ("documento", StringType()),
)

# Readings as typed fields parsed out of raw JSON documents.
READING_DOCUMENT = _struct(
    ("doc_id", LongType()),
    ("codigo", LongType()),
    ("estacion_codigo", StringType()),
    ("sensor_codigo", StringType()),
    ("valor", DoubleType()),
    ("unidad_medida", StringType()),
    ("fecha", TimestampType()),
)

# Reading documents as the document import expects them (ids renamed to codes).
EXPORTED_READING = _struct(
    ("codigo", LongType()),
    ("estacion_codigo", StringType()),
    ("sensor_codigo", StringType()),
    ("valor", DoubleType()),
    ("unidad_medida", StringType()),
    ("fecha", StringType()),
)

# Migrated readings collection.
MEDICIONES = _struct(
    ("_id", StringType()),
    ("valor", DoubleType()),
    ("unidad_medida", StringType()),
    ("fecha", TimestampType()),
    ("estacion_id", StringType()),
    ("sensor_id", StringType()),
)

STATION_CATALOGUE_ENTRY = _struct(
    ("id", StringType()),
    ("nombre", StringType()),
    ("municipio_id", IntegerType()),
    ("latitud", DoubleType()),
    ("longitud", DoubleType()),
    ("nuevo", BooleanType()),
)

# Tables of a station-model folder, by name.
TABLES = {
    "datos_provisionales": RAW_FEED,
    "observaciones": OBSERVACIONES,
    "lecturas_paralelas": OBSERVACIONES,
    "estaciones": ESTACIONES,
    "municipios": MUNICIPIOS,
    "zonas": ZONAS,
    "departamentos": DEPARTAMENTOS,
    "sensores": SENSORES,
    "mediciones_json": MEDICIONES_JSON,
}

# The six tables of the normalised relational model.
MODEL_TABLES = ["departamentos", "zonas", "municipios", "estaciones", "sensores", "observaciones"]
