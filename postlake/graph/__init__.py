"""Mention, repost and hashtag graphs, and iterative algorithms on them.

Each iteration is checkpointed to the shared directory, so losing an executor only requires recomputing one step.
"""
