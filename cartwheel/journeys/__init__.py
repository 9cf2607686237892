"""User journey analytics: visits, page transitions, funnels and purchase attribution."""
