"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HEIGHT_TYPE = DecimalType(3, 2)
MONEY_TYPE = DecimalType(15, 2)


def columns(**types: DataType) -> StructType:
    """Build an all-nullable schema, so that validation rules can report missing required values."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The nine player columns, in roster file order.
PLAYER_TYPES = {
    "nombre": StringType(),
    "posicion": StringType(),
    "edad": IntegerType(),
    "altura": HEIGHT_TYPE,
    "pie": StringType(),
    "fichado": DateType(),
    "equipo_anterior": StringType(),
    "valor_mercado": MONEY_TYPE,
    "equipo": StringType(),
}
PLAYER_COLUMNS = tuple(PLAYER_TYPES)

_FEED_TYPES = {"seq": LongType(), "sent_at": TimestampNTZType()}

TABLE_SCHEMAS = {
    "players": columns(**PLAYER_TYPES, seq=LongType()),
    "scout_reports": columns(seq=LongType(), **PLAYER_TYPES),
    "shirt_numbers": columns(jugador=StringType(), dorsal=IntegerType()),
    "roster_lines": columns(file_id=LongType(), line_no=LongType(), line=StringType()),
    "player_inserts": columns(**_FEED_TYPES, **PLAYER_TYPES),
    "number_requests": columns(
        **_FEED_TYPES, jugador=StringType(), dorsal=IntegerType()
    ),
    "transfers": columns(
        **_FEED_TYPES,
        nombre=StringType(),
        fichado=DateType(),
        equipo=StringType(),
        valor_mercado=MONEY_TYPE,
    ),
    "number_policies": columns(
        policy_name=StringType(),
        posicion=StringType(),
        preferred=ArrayType(IntegerType()),
    ),
    "report_cutoffs": columns(cutoff_id=LongType(), dia=StringType()),
}
