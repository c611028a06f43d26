"""Display labels used by the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes 1-6 and their labels; any other code or null is "Outros".
PAYMENT_LABELS = {1: "Cartão", 2: "Dinheiro", 3: "Isento", 4: "Disputa", 5: "Desconhecido", 6: "Cancelado"}
# Vendor codes and their labels; any other code or null is "Outros".
VENDOR_LABELS = {1: "Creative Mobile", 2: "Verifone"}
OTHER_LABEL = "Outros"
# Weekday names, Monday first.
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")


def _lookup(code: Column, table: dict[int, str]) -> Column:
    out = None
    for key, label in table.items():
        out = F.when(code == key, F.lit(label)) if out is None else out.when(code == key, F.lit(label))
    return out.otherwise(F.lit(OTHER_LABEL))


def payment_label(payment_type: Column) -> Column:
    return _lookup(payment_type, PAYMENT_LABELS)


def vendor_label(vendor_id: Column) -> Column:
    return _lookup(vendor_id, VENDOR_LABELS)


def day_order(ts: Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return F.weekday(ts) + F.lit(1)


def weekday_label(ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_order(ts))
