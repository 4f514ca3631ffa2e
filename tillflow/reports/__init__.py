"""Reports over the typed logs, orders and sales."""
