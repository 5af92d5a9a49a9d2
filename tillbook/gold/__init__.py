"""Gold layer: marts built on validated facts. Sales and returns are always aggregated separately before joining."""
