"""Behavioural features of customers, products and customer-product pairs."""
