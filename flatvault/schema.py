"""Column names and types shared by the offer and car tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 payload columns of a landed offer row, in table order. The spelling
# ``windows_oriention`` is the stored column name and is kept as is.
OFFER_PAYLOAD = [
    "id_offer",
    "amount_rooms",
    "offer_type",
    "address",
    "square",
    "house_address",
    "parking_space",
    "price",
    "phones",
    "description",
    "repair",
    "square_rooms",
    "balcony",
    "windows_oriention",
    "bathroom",
    "is_possible_with_kids_animals",
    "additional_description",
    "residential_complex_title",
    "ceiling_height",
    "lift",
    "garbage_chute",
    "link_to_offer",
]

LINEAGE = ["dataflow_id", "dataflow_dttm"]

OFFER_RAW_SCHEMA = T.StructType(
    [T.StructField("dataflow_id", T.StringType()), T.StructField("dataflow_dttm", T.TimestampNTZType())]
    + [
        T.StructField(c, T.IntegerType() if c == "id_offer" else T.StringType())
        for c in OFFER_PAYLOAD
    ]
)

SATELLITE_TECH = [
    "dataflow_id",
    "dataflow_dttm",
    "source_system_dk",
    "apartment_offer_rk",
    "valid_from",
    "hashdiff_key",
    "actual_flg",
    "delete_flg",
]
SATELLITE_COLUMNS = SATELLITE_TECH + OFFER_PAYLOAD

HUB_COLUMNS = ["dataflow_id", "dataflow_dttm", "source_system_dk", "apartment_offer_rk", "hub_key"]


def _typed(columns: list[str]) -> T.StructType:
    known = {f.name: f.dataType for f in OFFER_RAW_SCHEMA} | {"valid_from": T.TimestampNTZType(), "actual_flg": T.ShortType(), "delete_flg": T.ShortType()}
    return T.StructType([T.StructField(c, known.get(c, T.StringType())) for c in columns])


# The stored tables that a warehouse starts from.
BASE_SCHEMAS = {
    "offer_versions": _typed(SATELLITE_COLUMNS),
    "offer_hub": _typed(HUB_COLUMNS),
    "load_cuts": _typed(["job_nm", "table_nm", "cut_field_nm", "cut_field_value"]),
}

# Source-system code of the one listing site that is loaded.
OFFER_SOURCE = "001"

CAR_KEY = ["mark", "model", "engine_capacity", "year_of_release"]

CAR_CSV_SCHEMA = T.StructType(
    [
        T.StructField("mark", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("engine_capacity", T.FloatType()),
        T.StructField("year_of_release", T.IntegerType()),
        T.StructField("cost", T.DecimalType(18, 2)),
        T.StructField("file_date_of_relevance", T.DateType()),
    ]
)

RATE_TYPE = T.DecimalType(12, 4)
RUB_COST_TYPE = T.DecimalType(31, 6)
