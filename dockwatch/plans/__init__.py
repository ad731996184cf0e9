"""Query plans for the detection rule and the lookup and fact tables it shares with the reports."""
