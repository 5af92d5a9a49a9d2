"""Silver layer: conformed dimensions and trusted facts. Invalid rows are routed to review tables, never dropped."""
