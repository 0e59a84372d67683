"""Extraction profiles: which header rules, which item layout and which output columns.

Three layouts are built in. ``standard`` is the current 22-column table; ``compact`` is the older
17-column table that finds the company before the ``At.`` line and skips the dash cleanup;
``printed`` reads items without a pack column, copies the printed amount and attaches commodity
codes found anywhere in the text by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from billsift.functions import fields as H
from billsift.functions import items as L
from billsift.functions.fields import FieldRule
from billsift.functions.items import ItemLayout


@dataclass(frozen=True)
class Profile:
    name: str
    headers: tuple[FieldRule, ...]
    layout: ItemLayout
    columns: tuple[str, ...]
    dash_columns: tuple[str, ...] = ()
    computed_amount: bool = True
    positional_hsn: bool = False

    @property
    def header_names(self) -> tuple[str, ...]:
        return tuple(rule.name for rule in self.headers)

    @property
    def item_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.header_names)


# Cells that stand for "no value" in the standard table and are shown as '-'.
DASH_VALUES = ("", ".", "Total", "Advance")

STANDARD = Profile(
    name="standard",
    headers=H.STANDARD_HEADERS,
    layout=L.STANDARD,
    columns=(
        "goods_description",
        "hsn_sac",
        "bags",
        "pack",
        "quintal",
        "rate",
        "amount",
        "company_name",
        "invoice_no",
        "fssai",
        "date_of_invoice",
        "gstin_no",
        "gstin",
        "pan_no",
        "tan_no",
        "std",
        "shipped_to",
        "transport",
        "place_of_supply",
        "vehicle_no",
        "licence_no",
        "mobile_no",
    ),
    dash_columns=("transport", "place_of_supply", "vehicle_no", "licence_no", "mobile_no"),
)

COMPACT = Profile(
    name="compact",
    headers=(
        H.COMPANY_NAME_AT,
        H.INVOICE_NO,
        H.DATE_OF_INVOICE,
        H.GSTIN_NO,
        H.GSTIN,
        H.SHIPPED_TO,
        H.TRANSPORT,
        H.VEHICLE_NO,
        H.LICENCE_NO,
        H.MOBILE_NO,
    ),
    layout=L.STANDARD,
    columns=(
        "goods_description",
        "hsn_sac",
        "bags",
        "pack",
        "quintal",
        "rate",
        "amount",
        "company_name",
        "invoice_no",
        "date_of_invoice",
        "gstin_no",
        "gstin",
        "shipped_to",
        "transport",
        "vehicle_no",
        "licence_no",
        "mobile_no",
    ),
)

PRINTED = Profile(
    name="printed",
    headers=(
        H.COMPANY_NAME_AT,
        H.INVOICE_NO,
        H.DATE_OF_INVOICE,
        H.GSTIN_NO,
        H.FSSAI_COLON,
        H.PAN_NO,
        H.TAN_NO,
        H.PLACE_OF_SUPPLY,
        H.STATION,
        H.GSTIN,
        H.SHIPPED_TO,
        H.TRANSPORT,
        H.VEHICLE_NO,
        H.LICENCE_NO,
        H.MOBILE_NO,
        H.STD,
    ),
    layout=L.PRINTED,
    columns=(
        "goods_description",
        "bags",
        "quintal",
        "rate",
        "amount",
        "company_name",
        "invoice_no",
        "date_of_invoice",
        "gstin_no",
        "fssai",
        "pan_no",
        "tan_no",
        "place_of_supply",
        "station",
        "gstin",
        "hsn_sac",
        "shipped_to",
        "transport",
        "vehicle_no",
        "licence_no",
        "mobile_no",
        "std",
    ),
    computed_amount=False,
    positional_hsn=True,
)

PROFILES = {p.name: p for p in (STANDARD, COMPACT, PRINTED)}

# Spreadsheet headers of the output columns.
DISPLAY_HEADERS = {
    "goods_description": "Goods Description",
    "hsn_sac": "HSN/SAC",
    "bags": "Bags",
    "pack": "Pack",
    "quintal": "Quintal",
    "rate": "Rate",
    "amount": "Amount",
    "company_name": "Company Name",
    "invoice_no": "Invoice No",
    "fssai": "FSSAI",
    "date_of_invoice": "Date of Invoice",
    "gstin_no": "GSTIN NO",
    "gstin": "GSTIN",
    "pan_no": "PAN NO",
    "tan_no": "TAN NO",
    "std": "STD",
    "shipped_to": "Shipped to",
    "transport": "Transport",
    "place_of_supply": "Place of Supply",
    "vehicle_no": "Vehicle No",
    "licence_no": "Licence No",
    "mobile_no": "Mobile No",
    "station": "Station",
}


def get(profile: str | Profile) -> Profile:
    return profile if isinstance(profile, Profile) else PROFILES[profile]
