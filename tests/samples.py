"""Seven small sample sessions and helpers to build session rows in tests.

The sessions are invented shop visits: searches, results pages, clicks and
purchases chosen to exercise every rule of the report.  Money is given in
whole units here and stored in millionths, as the session table stores it.
"""

from __future__ import annotations

from searchlens.schema import SESSIONS

HOST = "www.shop.example"
NET = "public isp"


def blank():
    return [("", False, 0, 0.0)]


def show(*skus):
    return [(s, False, 0, 0.0) for s in skus]


def click(sku):
    return [(sku, True, 0, 0.0)]


def buy(*lines):
    return [(sku, False, qty, price * 1e6) for sku, qty, price in lines]


def hit(n, path, label=None, products=None, action="0", host=HOST, category=None):
    if label is not None or category is not None:
        event = (category or "search", "submit", label)
    else:
        event = (None, None, None)
    return (n, (path, host), (action,), event, products)


def session(visitor, visit, day, revenue, hits, net=NET, shard=None):
    totals = (None if revenue is None else revenue * 1e6,)
    return (visitor, visit, day, totals, (net,), hits, shard or f"web_sessions_{day}")


def seven_sessions():
    """The seven sample sessions a–g as rows of the session schema."""
    a = session("1", 1, "20171220", 100, [
        hit(1, "/", products=blank()),
        hit(2, "/?q=fake+search", products=show("sku0", "sku1")),
        hit(3, "/?q=fake+search", products=click("sku0")),
        hit(4, "/checkout", products=buy(("sku0-000", 1, 100)), action="6"),
    ])
    b = session("2", 1, "20171220", None, [
        hit(1, "/", products=blank()),
        hit(2, "/", "search string"),
        hit(3, "/?q=search+string", products=blank()),
    ])
    c = session("2", 2, "20171220", None, [
        hit(1, "/", products=blank()),
        hit(2, "/", "search string"),
        hit(3, "/?q=search+string", products=blank()),
        hit(4, "/?q=search+string", products=click("sku0")),
        hit(5, "/", "search another string"),
        hit(6, "/?q=search+another+string", products=click("sku0")),
    ])
    d = session("3", 1, "20171220", 200, [
        hit(1, "/", products=blank()),
        hit(2, "/", "search string", products=blank()),
        hit(3, "/?q=search+string", products=click("sku0")),
        hit(4, "/checkout", products=buy(("sku0-000", 2, 100)), action="6"),
    ])
    e = session("4", 1, "20171220", 100, [
        hit(1, "/", products=blank()),
        hit(2, "/", "Sêãrchí CrÃzĩ Éstrìng"),
        hit(3, "/?q=Sêãrchí CrÃzĩ Éstrìng", products=click("sku0")),
        hit(4, "/?q=Searchi%20Crazi%20Estring&sort=discount", products=click("sku0")),
        hit(5, "/?q=Searchi%20Crazi%20Estring&sort=discount", "Searchi crÃzĩ Éstrìng", products=blank()),
        hit(6, "/?q=Searchi%20crazi%20Estring&sort=discount", products=click("sku0")),
        hit(7, "/checkout", products=buy(("sku0-000", 1, 100)), action="6"),
    ])
    f = session("4", 2, "20171220", 100, [
        hit(1, "/", products=blank()),
        hit(2, "/", "Seãrchí Crazĩ estrìng", products=blank()),
        hit(3, "/?q=Seãrchí Crazĩ estrìng"),
        hit(4, "/?q=Searchi%20Crazi%20estring&sort=discount", products=click("sku1")),
        hit(5, "/?q=Searchi%20Crazi%20estring&sort=discount", "search other string"),
        hit(6, "/?q=search%20other%20string&sort=discount", products=click("sku0")),
        hit(7, "/checkout", products=buy(("sku0-000", 1, 100), ("sku1-000", 1, 150)), action="6"),
    ])
    g = session("4", 1, "20171221", 100, [
        hit(1, "/", products=blank()),
        hit(2, "/", "Seãrchí Crazĩ estrìng"),
        hit(3, "/?q=Seãrchí Crazĩ estrìng", products=click("sku0")),
    ])
    return [a, b, c, d, e, f, g]


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, SESSIONS)
