"""Three synthetic exports, small enough to calculate every report by hand."""

from pathlib import Path

from tests.support import document, to_json_date
from tillroll.locations import Locations


def _receipt(
    receipt_id: str,
    user_id: str,
    status: str,
    date_scanned: str,
    total_spent: str,
    **extra_fields,
) -> str:
    return document(
        receipt_id,
        userId=user_id,
        rewardsReceiptStatus=status,
        dateScanned=to_json_date(date_scanned),
        totalSpent=total_spent,
        **extra_fields,
    )


def _basket(reported_count: int, *items: dict) -> dict:
    return {"purchasedItemCount": reported_count, "rewardsReceiptItemList": items}


USERS = [
    *[document("u1", createdDate=to_json_date("2021-01-03"), state="OR", active=True)]
    * 2,
    document("u2", createdDate=to_json_date("2019-06-01"), role="staff", active=False),
]
BRANDS = [
    document(
        "b1", barcode="100", brandCode="OTHER", name="Other Co", category="Snacks"
    ),
    document(
        "b2",
        barcode="100",
        brandCode="Acme",
        name="Acmé & Sons",
        category="Beer & Wine",
        topBrand=True,
        cpg={"$id": {"$oid": "c1"}, "$ref": "Makers"},
    ),
    document(
        "b3", barcode="200", brandCode="200", name="Zed's", categoryCode="frozen food"
    ),
]
_SNACKS = _basket(
    3,
    {"barcode": "100", "description": "ACME chips", "quantityPurchased": 1},
    {"barcode": "100", "description": "ACME dip", "quantityPurchased": 1},
    {"barcode": "200", "quantityPurchased": 1},
)
_PIZZAS = _basket(
    5, {"barcode": "200", "description": "Zed pizza", "quantityPurchased": 2}
)
_FRUIT = _basket(1, {"description": "loose fruit"})
_DAY_AFTER = to_json_date("2021-01-16")
RECEIPTS = [
    _receipt("r1", "u1", "FINISHED", "2021-02-10", "10.00", **_SNACKS),
    _receipt(
        "r2",
        "u2",
        "FINISHED",
        "2021-01-15",
        "25.00",
        **_PIZZAS,
        purchaseDate=_DAY_AFTER,
    ),
    _receipt("r3", "u9", "REJECTED", "2021-02-11", "-4.50", **_FRUIT),
    _receipt("r4", "u1", "SUBMITTED", "2021-02-12", "n/a"),
]


def write_exports(
    root: Path, receipts=RECEIPTS, brands=BRANDS, users=USERS
) -> Locations:
    (root / "raw").mkdir(exist_ok=True)
    for name, docs in {"receipts": receipts, "brands": brands, "users": users}.items():
        (root / "raw" / f"{name}.json").write_text("".join(f"{doc}\n" for doc in docs))
    return Locations.under(str(root))
