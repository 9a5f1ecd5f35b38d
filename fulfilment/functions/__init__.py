"""Shared business rules as Spark ``Column`` expressions."""
