"""Band labels used by the reports, and a band expression builder.

Bands are tested in order; the last label catches everything else,
NULL included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping bands of the dashboard views: free, up to 15, up to 30, above.
DASHBOARD_SHIPPING_LABELS = (
    "Frete Grátis", "Frete Baixo (até R$15)", "Frete Médio (R$15-30)", "Frete Alto (> R$30)",
)
# Shipping bands of the analyses: free, up to 10, up to 15, above.
ANALYSIS_SHIPPING_LABELS = (
    "Frete Grátis", "Frete Baixo (até R$10)", "Frete Médio (R$10-15)", "Frete Alto (acima R$15)",
)
# Order-value bands of fifty reais.
TICKET_LABELS = ("Até R$ 50", "R$ 50 - R$ 100", "R$ 100 - R$ 150", "R$ 150 - R$ 200", "Acima de R$ 200")
# Basket sizes in units.
BASKET_LABELS = ("1 Item (Unitário)", "2 Itens (Dupla)", "3 a 5 Itens (Cesta Média)", "6+ Itens (Cesta Grande)")
# Loyalty segments by number of orders.
SEGMENT_LABELS = ("Cliente Único (1 compra)", "Cliente Recorrente (2 compras)", "Cliente Fiel (3+ compras)")


def first_match(cases: list[tuple[Column, str]], otherwise: str) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def shipping_band(shipping: Column, edges: tuple[float, float], labels: tuple[str, ...]) -> Column:
    """Free when exactly 0, then (0, e1], (e1, e2]; NULL and negative fall in the last band."""
    low, high = edges
    return first_match([
        (shipping == 0, labels[0]),
        ((shipping > 0) & (shipping <= low), labels[1]),
        ((shipping > low) & (shipping <= high), labels[2]),
    ], labels[3])


def ticket_band(total: Column, edges: tuple[float, ...] = (50, 100, 150, 200),
                labels: tuple[str, ...] = TICKET_LABELS) -> Column:
    """Lower edges inclusive: below e1, [e1, e2), ..., the rest."""
    return first_match([(total < e, lbl) for e, lbl in zip(edges, labels)], labels[len(edges)])


def basket_band(units: Column, labels: tuple[str, ...] = BASKET_LABELS) -> Column:
    return first_match([
        (units == 1, labels[0]),
        (units == 2, labels[1]),
        (units.between(3, 5), labels[2]),
    ], labels[3])


def loyalty_segment(orders: Column, labels: tuple[str, ...] = SEGMENT_LABELS) -> Column:
    return first_match([(orders == 1, labels[0]), (orders == 2, labels[1])], labels[2])
