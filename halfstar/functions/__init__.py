"""Column expressions shared by the operators. All run in the JVM unless noted otherwise."""
