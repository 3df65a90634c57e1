"""Business analyses composed from the operators: value, monthly reporting, holdings, sales,
retention, agents, campaigns, underwriting and digital service."""
