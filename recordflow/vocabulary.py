"""Default vocabulary for deducing a destination from a column's exact name.

Rules are tried in order and the first match wins: identifiers, then
metadata, then synonyms; any other name falls back to the overflow field.
Names are matched exactly and case-sensitively. Callers can pass their own
rule table to :func:`recordflow.operators.registry.deduce_mappings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Identifier columns: kept in additionalInfo under these keys, confidence medium.
IDENTIFIER_KEYS = {
    "sourceTaxId": ["cnpj", "cuit", "nit", "rut", "tax_id"],
    "sourceTaxIdRoot": ["cnpj_basico"],
    "sourceTaxIdType": ["tax_id_type"],
    "sourceRecordId": ["company_id"],
    "sourceRegistrationNumber": ["matricula"],
}

# Metadata columns: deliberately unmapped (destination, key and confidence null).
METADATA_COLUMNS = [
    "cod_modular", "confidence", "email_flag", "email_valid", "establishment", "expediente",
    "linked_to_company", "matched_nit", "offer_id", "osm_id", "osm_match_conf", "osm_phone_type",
    "osm_phone_valid", "osm_type", "phone_type", "phone_valid", "quality_score", "quality_tier",
    "rep_phone_type", "rep_phone_valid", "score", "via",
]

# Synonyms: target field <- column names, confidence high, no key.
SYNONYMS = {
    "title": ["company", "lead_name", "legal_name", "name", "osm_name", "proveedor", "razao",
              "razao_social", "razon_social", "titular"],
    "categoryName": ["activity_code", "activity_desc", "categoria", "category", "clase",
                     "clasificacion", "cnae", "keytype", "level", "sector", "servicio",
                     "sub_categoria", "tourism_cat"],
    "address": ["address", "direccion"],
    "city": ["city", "ciudad", "comuna", "dist", "lead_city", "localidad", "municipio"],
    "state": ["departamento", "dept", "provincia", "region", "state", "uf"],
    "postalCode": ["cep", "postal_code", "postcode"],
    "countryCode": ["country"],
    "phoneUnformatted": ["crawl_phone", "crawl_whatsapp", "e164", "lead_phone", "osm_phone",
                         "osm_phone_landline", "osm_phone_mobile", "phone", "phone2",
                         "phone_e164", "phone_landline", "phone_mobile", "rep_phone",
                         "rep_phone_e164", "rep_phone_landline", "rep_phone_mobile", "whatsapp"],
    "website": ["domain", "osm_website", "site", "web", "website"],
    "email": ["crawl_email", "email", "email_generic", "osm_email", "rep_email"],
    "neighborhood": ["neighborhood"],
    "openingHours": ["opening_hours"],
}

# Fallback for any other name.
FALLBACK_FIELD = "additionalInfo"
FALLBACK_CONFIDENCE = "low"

RULES_SCHEMA = StructType([
    StructField("source_column", StringType(), False),
    StructField("rule_order", IntegerType(), False),
    StructField("destination_field", StringType(), True),
    StructField("additional_info_key", StringType(), True),
    StructField("confidence", StringType(), True),
])


def rule_rows() -> list[tuple]:
    """The vocabulary as ``(column, order, destination, key, confidence)`` rows.

    ``order`` is the rule family (0 identifier, 1 metadata, 2 synonym); when a
    name appears in several families the lowest order wins.
    """
    rows = []
    for key, cols in IDENTIFIER_KEYS.items():
        rows += [(c, 0, "additionalInfo", key, "medium") for c in cols]
    rows += [(c, 1, None, None, None) for c in METADATA_COLUMNS]
    for field, cols in SYNONYMS.items():
        rows += [(c, 2, field, None, "high") for c in cols]
    return rows


def rules_frame(spark: SparkSession) -> DataFrame:
    """The default vocabulary as a small DataFrame (one row per column name)."""
    return spark.createDataFrame(rule_rows(), RULES_SCHEMA)
