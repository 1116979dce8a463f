"""Reports over business listings and their reviews, as Spark DataFrame jobs.

Listings carry a weekly schedule of opening hours; reviews carry votes. The package cleans the
schedules and answers: when do businesses open and close (exact percentiles per postal code and
weekday), how many are open at a given time per city, and which business closed on a given day
draws the most "cool" votes per postal code. Every operator is a DataFrame-to-DataFrame function
built from Spark's own expressions.
"""
