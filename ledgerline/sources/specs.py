"""Declarative specs of the API sources whose responses are landed as pages.

A spec says where the records sit in a response envelope, how the next
cursor is found, how a record becomes a flat row, and which columns a batch
must carry.  One generic job (``sources.pages``) reads any source from its
spec; adding a source means adding a spec and its required columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import minor_to_major, parse_iso_utc


def _passthrough(df: DataFrame, consumed: tuple[str, ...]) -> list[str]:
    """Columns a normaliser carries through unchanged (page keys and any extras)."""
    return [c for c in df.columns if c not in consumed]


def has_key(json_text: Column, path: tuple[str, ...]) -> Column:
    """True when the JSON object holds the (possibly nested) key ``path``."""
    obj = json_text
    for part in path[:-1]:
        obj = F.get_json_object(obj, f"$.{part}")
    return F.coalesce(F.array_contains(F.json_object_keys(obj), F.lit(path[-1])), F.lit(False))


@dataclass(frozen=True)
class SourceSpec:
    name: str
    records_field: str
    envelope_fields: str
    next_cursor: Callable[[Column, Column], Column]
    normalize: Callable[[DataFrame], DataFrame]
    # Normalised column -> wire key path whose presence means the column is present.
    required: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # Whether the loader cannot accept a record (its JSON text); None accepts all.
    rejects: Callable[[Column], Column] | None = None

    def envelope_schema(self) -> str:
        return f"{self.records_field} array<string>, {self.envelope_fields}"


# --- charges ---------------------------------------------------------------

CHARGE_RECORD = ("id string, customer string, amount long, amount_refunded long, currency string, "
                 "status string, paid boolean, refunded boolean, description string, "
                 "receipt_email string, failure_code string, failure_message string, created long")

# Loader rules for a charge record, in report order: (reason, failing condition).
CHARGE_RULES = (
    ("missing_id", lambda k, r: ~F.array_contains(k, "id")),
    ("missing_amount", lambda k, r: ~F.array_contains(k, "amount")),
    ("missing_currency", lambda k, r: ~F.array_contains(k, "currency")),
    ("missing_status", lambda k, r: ~F.array_contains(k, "status")),
    ("missing_paid", lambda k, r: ~F.array_contains(k, "paid")),
    ("missing_created", lambda k, r: ~F.array_contains(k, "created")),
    ("null_amount", lambda k, r: F.array_contains(k, "amount") & r["amount"].isNull()),
    ("null_amount_refunded",
     lambda k, r: F.array_contains(k, "amount_refunded") & r["amount_refunded"].isNull()),
    ("null_currency", lambda k, r: F.array_contains(k, "currency") & r["currency"].isNull()),
)


def known_keys(keys: Column) -> Column:
    """The keys of a JSON object; none for a null or a scalar in its place."""
    return F.coalesce(keys, F.array().cast("array<string>"))


def charge_reasons(keys: Column, rec: Column) -> Column:
    """Failed loader rules of a charge record, comma-separated in rule order; NULL if none."""
    keys = known_keys(keys)
    flags = [F.when(cond(keys, rec), F.lit(name)) for name, cond in CHARGE_RULES]
    joined = F.concat_ws(",", *flags)
    return F.when(joined != "", joined)


def charge_rejected(record: Column) -> Column:
    """Whether a charge record, as JSON text, breaks a loader rule."""
    return charge_reasons(F.json_object_keys(record), F.from_json(record, CHARGE_RECORD)).isNotNull()


def normalize_charges(records: DataFrame) -> DataFrame:
    """Charge objects (JSON text in ``record``) to flat raw charge rows.

    Amounts are divided by 100 exactly; an absent ``amount_refunded`` is 0
    and an absent ``refunded`` is false, while explicit JSON nulls stay NULL.
    ``is_valid`` is false when the loader cannot accept the record.
    """
    keys = known_keys(F.json_object_keys("record"))
    rec = F.from_json("record", CHARGE_RECORD)
    parsed = records.withColumns({"__k": keys, "__r": rec})
    k, r = F.col("__k"), F.col("__r")

    def has(name: str) -> Column:
        return F.array_contains(k, name)

    return parsed.select(
        *_passthrough(records, ("record",)),
        r["id"].alias("payment_id"),
        r["customer"].alias("customer_id"),
        minor_to_major(r["amount"]).alias("amount"),
        F.when(has("amount_refunded"), minor_to_major(r["amount_refunded"]))
        .otherwise(F.lit(0).cast("decimal(18,2)")).alias("amount_refunded"),
        F.upper(r["currency"]).alias("currency"),
        r["status"].alias("status"),
        r["paid"].alias("paid"),
        F.when(has("refunded"), r["refunded"]).otherwise(F.lit(False)).alias("refunded"),
        r["description"].alias("description"),
        r["receipt_email"].alias("receipt_email"),
        r["failure_code"].alias("failure_code"),
        r["failure_message"].alias("failure_message"),
        r["created"].alias("created_at"),
        F.lit("stripe").alias("source_name"),
        charge_reasons(k, r).isNull().alias("is_valid"),
    )


def _charge_next(env: Column, records: Column) -> Column:
    last = F.try_element_at(records, F.lit(-1))
    return F.when(env["has_more"] & (F.size(records) > 0), F.get_json_object(last, "$.id"))


# --- contacts --------------------------------------------------------------

# Properties requested from the CRM, and the raw column each lands in.
CONTACT_PROPERTIES = {
    "email": "email",
    "firstname": "first_name",
    "lastname": "last_name",
    "phone": "phone",
    "company": "company",
    "lifecyclestage": "lifecycle_stage",
    "hs_lead_status": "lead_status",
    "country": "country",
    "city": "city",
    "createdate": "created_at",
    "lastmodifieddate": "updated_at",
    "hubspot_owner_id": "owner_id",
    "hs_analytics_source": "acquisition_channel",
}

CONTACT_RAW_ORDER = ("customer_id", "email", "first_name", "last_name", "phone", "company",
                     "lifecycle_stage", "lead_status", "country", "city", "created_at",
                     "updated_at", "owner_id", "acquisition_channel", "source_name")


def contact_properties(records: DataFrame) -> DataFrame:
    """Contact objects to (customer_id, properties) keeping only requested properties."""
    parsed = F.from_json("record", "id string, properties map<string,string>")
    wanted = F.array(*[F.lit(p) for p in CONTACT_PROPERTIES])
    return records.withColumn("__c", parsed).select(
        *_passthrough(records, ("record",)),
        F.col("__c.id").alias("customer_id"),
        F.map_filter(F.col("__c.properties"), lambda key, _: F.array_contains(wanted, key))
        .alias("properties"))


def normalize_contacts(scanned: DataFrame) -> DataFrame:
    """Scanned contacts to raw contact rows; values stay text exactly as given."""
    props = F.col("properties")
    cols = {raw: F.element_at(props, F.lit(prop)) for prop, raw in CONTACT_PROPERTIES.items()}
    cols["customer_id"] = F.col("customer_id")
    cols["source_name"] = F.lit("hubspot")
    keep = _passthrough(scanned, ("properties", "customer_id"))
    return scanned.select(*keep, *[cols[c].alias(c) for c in CONTACT_RAW_ORDER])


def _normalize_contact_records(records: DataFrame) -> DataFrame:
    return normalize_contacts(contact_properties(records))


def _contact_next(env: Column, records: Column) -> Column:
    return env["paging"]["next"]["after"]


# --- orders ----------------------------------------------------------------

ORDER_RECORD = ("id long, total_price string, currency string, financial_status string, "
                "email string, customer struct<id string>, created_at string")


def normalize_orders(records: DataFrame) -> DataFrame:
    """Shop orders to flat rows; a price that is not a number becomes NULL."""
    r = F.col("__o")
    return records.withColumn("__o", F.from_json("record", ORDER_RECORD)).select(
        *_passthrough(records, ("record",)),
        r["id"].alias("order_id"),
        r["total_price"].try_cast("decimal(18,2)").alias("total_price"),
        r["currency"].alias("currency"),
        r["financial_status"].alias("financial_status"),
        r["email"].alias("email"),
        r["customer"]["id"].alias("customer_id"),
        parse_iso_utc(r["created_at"]).alias("created_at"))


def _order_next(env: Column, records: Column) -> Column:
    return env["next_page_info"]


STRIPE = SourceSpec(
    name="stripe", records_field="data", envelope_fields="has_more boolean",
    next_cursor=_charge_next, normalize=normalize_charges,
    required={"payment_id": ("id",), "amount": ("amount",), "currency": ("currency",),
              "status": ("status",), "created_at": ("created",)},
    rejects=charge_rejected)

HUBSPOT = SourceSpec(
    name="hubspot", records_field="results", envelope_fields="paging struct<next struct<after string>>",
    next_cursor=_contact_next, normalize=_normalize_contact_records,
    required={"customer_id": ("id",), "email": ("properties", "email"),
              "created_at": ("properties", "createdate")})

SHOPIFY = SourceSpec(
    name="shopify", records_field="orders", envelope_fields="next_page_info string",
    next_cursor=_order_next, normalize=normalize_orders,
    required={"order_id": ("id",), "total_price": ("total_price",), "created_at": ("created_at",)})

SPECS = {s.name: s for s in (STRIPE, HUBSPOT, SHOPIFY)}
