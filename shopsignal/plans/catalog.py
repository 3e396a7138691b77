"""Registry of all queries by name, used by the CLI."""

from shopsignal.plans.ingest import catalog as ingest
from shopsignal.plans.items import catalog as items
from shopsignal.plans.logins import catalog as logins
from shopsignal.plans.orders import catalog as orders
from shopsignal.plans.shoppers import catalog as shoppers
from shopsignal.plans.traffic import catalog as traffic

QUERIES = {
    query.__name__: query
    for catalog in (ingest, items, traffic, logins, orders, shoppers)
    for query in catalog.QUERIES
}
