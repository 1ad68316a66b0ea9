"""The target record's fields and the registry's columns."""

from __future__ import annotations

# The 20 text fields of a target record, in the target model's order.
TARGET_FIELDS = (
    "title", "categoryName", "address", "neighborhood", "street", "city", "postalCode",
    "state", "countryCode", "phoneUnformatted", "permanentlyClosed", "openingHours",
    "website", "additionalInfo", "error", "errorDescription", "description",
    "descriptionMd", "slug", "email",
)

# Target fields that gather several source columns into one JSON object.
JSON_FIELDS = ("additionalInfo", "openingHours")

# Target fields that take one source value each.
PLAIN_FIELDS = tuple(f for f in TARGET_FIELDS if f not in JSON_FIELDS)

PHONE_FIELD = "phoneUnformatted"
EMAIL_FIELD = "email"

# The source table every company source exposes.
COMPANY_TABLE = "companies"

# Target model name written into deduced mappings.
TARGET_DOMAIN = "LeadResult"

MAPPING_COLUMNS = (
    "source_key", "source_table", "source_column", "destination_domain",
    "destination_field", "additional_info_key", "confidence", "origin",
)
