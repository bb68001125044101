"""Descriptive analyses of trends, products, stores and customers."""
