"""Reusable table operators built from DataFrame primitives.

numbering  consecutive numbers and dense ranks that do not funnel a whole
           table, or one hot group, through a single task
grouping   case-insensitive grouping, NULL-safe joins, group aggregates
           attached to rows
profile    column profiling over whole feeds in one scan
rules      data-quality rule shapes that return violating rows
"""
