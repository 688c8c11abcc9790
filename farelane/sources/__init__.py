"""Readers and writers for raw tables, files, the catalog and relational databases.

Paths may use any URI scheme supported by the cluster's Hadoop file systems.
"""
