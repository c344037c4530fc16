"""The five quarterly marts. They accept raw or staged facts and aggregate every input row."""
