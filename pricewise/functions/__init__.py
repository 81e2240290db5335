"""Column expressions shared by the operators: guarded ratios, exact
threshold tests, top-1 selection by aggregate and the price grid."""
