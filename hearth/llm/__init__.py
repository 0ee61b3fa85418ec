"""Training-data preparation at corpus scale: de-duplication, language and toxicity
scores, license notices, source mixing, sequence packing and nearest neighbours."""
