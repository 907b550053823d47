"""provender: an incremental food-delivery warehouse on Spark.

Raw sources (a relational bonus system, a document store of users,
restaurants and orders, and a paged courier API) are staged, modelled as
dimensions and a sales fact, and rolled up into courier payout and
restaurant settlement marts.  Every step is a DataFrame job.
"""
