"""Jobs over a folder of exported tables: each reads its inputs, runs the
operators and, for pipeline jobs, writes the lake layers."""
