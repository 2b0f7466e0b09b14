"""An in-memory stand-in for the commerce API, for the live-source tests.

Every order here is made up for the test: day ``d`` of January 2026 has
``40 * d`` orders, one every few minutes, all on sales channel '1'.
"""

from datetime import datetime, timedelta


def _orders():
    out = []
    for day in range(1, 4):
        base = datetime(2026, 1, day)
        count = 40 * day
        for i in range(count):
            ts = base + timedelta(seconds=i * 86400 // count)
            out.append({"orderId": f"{day:02d}-{i:04d}", "sequence": str(i), "status": "invoiced",
                        "creationDate": ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "lastChange": None,
                        "salesChannel": "1"})
    return out


ORDERS = _orders()


def list_orders(start, end, page, per_page, channel):
    lo = datetime.strptime(start, "%Y-%m-%dT%H:%M:%S.000Z")
    hi = datetime.strptime(end, "%Y-%m-%dT%H:%M:%S.000Z")
    hits = [o for o in ORDERS if lo <= datetime.strptime(o["creationDate"], "%Y-%m-%dT%H:%M:%S.000Z") <= hi
            and (channel is None or o["salesChannel"] == channel)]
    pages = -(-len(hits) // per_page)
    chunk = hits[(page - 1) * per_page: page * per_page] if page <= 3 else []
    return {"list": chunk, "paging": {"total": len(hits), "pages": pages, "currentPage": page, "perPage": per_page}}


def get_document(order_id):
    if order_id.endswith("7"):
        raise TimeoutError("request timed out")
    return '{"orderId": "%s", "status": "invoiced"}' % order_id
