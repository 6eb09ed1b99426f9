"""Table definitions for the star schema and its inputs.

The *grain* of the warehouse is a quarter (without its year), a place, a platform and a device.
A *member* is a row of a dimension, and the *fact key* consists of a fact's four foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SUCCESSES = "total_conexiones_exitosas"
FAILURES = "intentos_acceso_fallido"
MEASURES = (SUCCESSES, FAILURES)

FLAG = "conexion_exitosa"
RAW_TEXT = ("fecha", "localidad", "plataforma", "dispositivo", "sistema_operativo")
RAW_VALUES = (*RAW_TEXT, FLAG)

COMBINATION = ("ciudad", "provincia", "nombre_plataforma", "tipo_dispositivo")
GRAIN = ("trimestre", *COMBINATION)
FACT_KEY = ("id_tiempo", "id_ubicacion", "id_plataforma", "id_dispositivo")

MAX_NAME_LENGTH = 255

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()


@dataclass(frozen=True, eq=False)
class Table:
    """A named table whose first column is its primary key."""

    name: str
    schema: StructType
    natural_key: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.names)

    @property
    def primary_key(self) -> str:
        return self.columns[0]

    @property
    def values(self) -> tuple[str, ...]:
        """All columns except the primary key."""
        return self.columns[1:]

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.schema if field.dataType == _TEXT)


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table referenced by the fact table."""

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns, populated from the first source row for each member."""
        return tuple(name for name in self.values if name not in self.natural_key)

    @property
    def grain_columns(self) -> tuple[str, ...]:
        """The grain columns used to look up a member of this dimension."""
        return tuple(name for name in self.values if name in GRAIN)


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TIME = Dimension(
    "tiempo",
    _struct(id_tiempo=_LONG, dia=_INT, mes=_INT, anio=_INT, trimestre=_INT),
    natural_key=("dia", "mes", "anio"),
)
PLACE = Dimension(
    "ubicacion",
    _struct(id_ubicacion=_LONG, ciudad=_TEXT, provincia=_TEXT),
    natural_key=("ciudad", "provincia"),
)
PLATFORM = Dimension(
    "plataforma",
    _struct(id_plataforma=_LONG, nombre_plataforma=_TEXT, conexion=_TEXT),
    natural_key=("nombre_plataforma",),
)
DEVICE = Dimension(
    "dispositivo",
    _struct(id_dispositivo=_LONG, tipo_dispositivo=_TEXT, sistema_operativo=_TEXT),
    natural_key=("tipo_dispositivo",),
)
FACT = Table(
    "consumo",
    _struct(id_consumo=_LONG, **dict.fromkeys(FACT_KEY + MEASURES, _LONG)),
    natural_key=FACT_KEY,
)

DIMENSIONS = (TIME, PLACE, PLATFORM, DEVICE)
STAR = (*DIMENSIONS, FACT)

# One row per connection attempt. `seq` is the log order and `entrega` the delivery date.
LOG = Table(
    "intentos",
    _struct(
        seq=_LONG,
        entrega=_DATE,
        **dict.fromkeys(RAW_TEXT, _TEXT),
        conexion_exitosa=_INT,
    ),
)

# Delivered CSV files, archived as one row per line. `id_linea` is the order within the file.
CSV_LINES = Table("lineas_csv", _struct(id_linea=_LONG, archivo=_TEXT, linea=_TEXT))

# Typed records from accepted CSV files. This table has no primary key.
TYPED_LOG = Table(
    "typed_log",
    _struct(
        archivo=_TEXT,
        fecha=_DATE,
        **dict.fromkeys(COMBINATION, _TEXT),
        sistema_operativo=_TEXT,
        conexion_exitosa=_INT,
    ),
)

# Staging extracts to be merged into the fact table. `lote` is the extract's batch number.
STAGED = Table(
    "extracto",
    _struct(
        id_fila=_LONG,
        lote=_LONG,
        tipo_dispositivo=_TEXT,
        ciudad=_TEXT,
        provincia=_TEXT,
        trimestre=_INT,
        nombre_plataforma=_TEXT,
        **dict.fromkeys(MEASURES + FACT_KEY, _LONG),
    ),
)
EXTRACT_COLUMNS = STAGED.columns[2:]

# Candidate rows for the place dimension, with caller-supplied ids.
INCOMING_PLACES = Table("ubicacion_nueva", PLACE.schema)

TABLES = {
    table.name: table for table in (*STAR, LOG, CSV_LINES, STAGED, INCOMING_PLACES)
}
