"""DataFrame-to-DataFrame operators over the order and ping feeds."""
