"""Decision-support reports on a warehouse of customers, orders, line items, parts and suppliers."""
