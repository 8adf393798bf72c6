"""Attribution models that distribute an order's credit across the sessions in its journey."""
