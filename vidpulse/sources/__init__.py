"""Inputs and outputs: stored tables, raw text logs, stored responses and text feeds."""
