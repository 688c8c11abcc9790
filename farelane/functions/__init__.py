"""Null-propagating column expressions. All except those in ``custom`` run in the JVM."""
