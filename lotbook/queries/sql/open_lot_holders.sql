SELECT DISTINCT holder FROM ${open_lots} ORDER BY holder
