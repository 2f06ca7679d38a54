"""Analyses implemented as DataFrame transformations. None of them writes a table.

There are two models of the same orders, with intentionally different metric definitions:

* The marts (`fact`, `marts`, `rfm`, `dashboard`) have one row per order of any status. Delivery
  time is measured from approval, lateness compares dates, and an order's score is its maximum
  review score.
* The delivery study (`items`, `satisfaction`, `distance`, `regions`, `maps`) has one row per
  delivered item. Delivery time is measured from purchase, lateness compares timestamps, and an
  order's score is its mean review score.

`quality.reconcile_fact_with_study` counts the orders on which the two disagree.
"""
