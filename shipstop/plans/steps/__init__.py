"""Individual reconciliation steps, each applied to a full table.

Each step shows the effect of one rule, which helps when debugging a line missing from a result or
onboarding a new source.
"""
