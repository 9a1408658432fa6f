"""Customer identity resolution: connected components over shared contacts.

The graph is bipartite: customer ids on one side, hashed contact values
(e-mail, tax number, phone) on the other, one edge per distinct
(customer, contact) seen on an export row. Linking customers through a
contact therefore never lists all pairs of customers sharing it, so a
contact shared by very many customers costs one edge per customer.

Most contacts belong to one customer and link nobody. Only customers who share
one take part in the search for components: each is linked to the smallest
customer id that has the contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import percent
from vitrine.functions.text import MISSING_MARKER
from vitrine.operators.components import connected_components

# Contact columns and the tags of their values.
CONTACT_COLUMNS = (("email_hash", "~e"), ("cgc_hash", "~c"), ("phone_hash", "~p"))


def contact_edges(pseudonymized: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact) edges; contacts are tagged by kind."""
    known = pseudonymized.where(F.col("customer_id") != MISSING_MARKER)
    contacts = F.array(*[
        F.when(F.col(c) != MISSING_MARKER, F.concat(F.lit(f"{tag}:"), F.col(c)))
        for c, tag in CONTACT_COLUMNS
    ])
    edges = known.select("customer_id", F.explode(contacts).alias("contact"))
    return edges.where(F.col("contact").isNotNull()).distinct()


def customer_links(edges: DataFrame) -> DataFrame:
    """a and b: customers who share a contact with others, and the smallest
    customer id that has it."""
    shared = edges.groupBy("contact").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last")).where("b < _last")
    return edges.join(shared, "contact").where("customer_id != b").select(F.col("customer_id").alias("a"), "b").distinct()


def connected_customers(pseudonymized: DataFrame) -> DataFrame:
    """customer_id, person_id (smallest id of its component) and person_size."""
    nodes = pseudonymized.where(F.col("customer_id") != MISSING_MARKER).select("customer_id").distinct()
    roots = connected_components(customer_links(contact_edges(pseudonymized)))
    labels = nodes.join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = labels.groupBy("person_id").agg(F.count("*").alias("person_size"))
    return labels.join(sizes, "person_id").select("customer_id", "person_id", "person_size")


def resolved_retention(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Retention and churn counted per resolved person."""
    per_customer = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    per_person = (per_customer.join(persons.select("customer_id", "person_id"), "customer_id")
                  .groupBy("person_id").agg(F.sum("orders").alias("orders")))
    totals = per_person.agg(
        F.count("*").alias("persons"), F.count_if(F.col("orders") >= 2).alias("repeat_persons"))
    retention = percent(F.col("repeat_persons"), F.col("persons"))
    return totals.select(
        "persons", "repeat_persons", retention.alias("retention_percent"),
        (F.lit(100) - retention).cast("decimal(38,2)").alias("churn_percent"),
    )
